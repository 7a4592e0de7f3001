SELECT seq, search_term, station_id, station_name, station_name IS DISTINCT FROM search_term AS is_alias
FROM {{missing_stations}} JOIN {{top_location}} USING (search_term)
WHERE station_id IS NOT NULL
