-- The rides that each storable document keeps.
SELECT scrape_ts, route_id, travel_date, page_no, pos,
       len(rides)::INTEGER AS ride_count, (len(legs) - len(rides))::INTEGER AS walk_count,
       coalesce(array_to_string([
           coalesce(ride ->> '$.origin.id', '?') || ',' || coalesce(ride ->> '$.destination.id', '?')
           FOR ride IN rides
       ], ','), '') AS stop_ids
FROM {{landed_results}}
WHERE len(legs) > 0 AND NOT lacks_station
