WITH final AS (
    SELECT * FROM {{upsert_stations}} WHERE {{station_update_allowed}}
    UNION ALL
    SELECT * FROM stations WHERE NOT {{station_update_allowed}}
)
SELECT station_id, final.station_name,
       CASE WHEN stations.station_name IS NULL THEN 'added'
            WHEN stations.station_name <> final.station_name THEN 'renamed'
            ELSE 'kept' END AS action
FROM final LEFT JOIN stations USING (station_id)
