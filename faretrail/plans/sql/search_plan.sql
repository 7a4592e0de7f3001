SELECT *,
       timezone('Europe/Berlin', travel_date + TIME '08:00:00') AS first_departure,
       timezone('Europe/Berlin', travel_date + TIME '20:15:00') AS last_arrival,
       3 AS max_transfers
FROM (
    SELECT * FROM {{search_grid}}
    UNION ALL
    SELECT 'debug', route_id, DATE '2026-08-26' + 60, 60, origin_id, destination_id FROM routes WHERE route_id = 1
)
