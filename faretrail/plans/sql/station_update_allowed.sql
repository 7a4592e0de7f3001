-- Whether the updated station table has neither a null nor a repeated name.
SELECT count(*) = count(DISTINCT station_name) FROM {{upsert_stations}}
