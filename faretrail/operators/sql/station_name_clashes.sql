WITH pooled AS (
    SELECT station_id, station_name FROM stations
    UNION
    SELECT location_id, location_name FROM {{scan_locations}}
    WHERE kind = 'stop' AND error_text IS NULL AND location_id IS NOT NULL AND location_name IS NOT NULL
)
SELECT station_name, count(*) AS id_count, min(pooled.station_id) AS first_id, max(pooled.station_id) AS last_id,
       stations.station_id AS stored_id
FROM pooled LEFT JOIN stations USING (station_name)
GROUP BY ALL
HAVING id_count > 1
