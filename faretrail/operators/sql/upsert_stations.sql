SELECT station_id, station_name
FROM (FROM stations UNION ALL BY NAME FROM {{resolved_stations}})
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY seq DESC NULLS LAST) = 1
