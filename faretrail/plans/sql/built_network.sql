-- The routes after both set-up stages, without ids. The inner query sees the updated stations.
WITH updated AS (SELECT station_id, station_name FROM {{station_sync}})
SELECT origin_id, destination_id, origin.station_name AS origin_name, destination.station_name AS destination_name,
       rule_no IS NOT NULL AS is_new
FROM (WITH stations AS (FROM updated) FROM {{built_routes}})
LEFT JOIN updated origin ON origin.station_id = origin_id
LEFT JOIN updated destination ON destination.station_id = destination_id
WHERE rule_no IS NULL OR {{station_update_allowed}}
