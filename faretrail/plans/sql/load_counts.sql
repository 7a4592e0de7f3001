SELECT * FROM (
    SELECT 'stations' AS table_name, count(*) AS row_count FROM {{resolved_stations}}
    UNION ALL
    SELECT 'routes', count(*) FILTER (is_new) FROM {{built_network}}
)
WHERE {{station_update_allowed}}
