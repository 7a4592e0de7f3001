SELECT search_term, lookup_id, error_text,
       max(location_id) FILTER (is_top_stop) AS station_id,
       max(location_name) FILTER (is_top_stop) AS station_name
FROM {{scan_locations}}
WHERE lookup_id IN (SELECT max(lookup_id) FROM location_lookups GROUP BY search_term)
GROUP BY ALL
