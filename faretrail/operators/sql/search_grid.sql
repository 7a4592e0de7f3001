SELECT 'full' AS run_mode, route_id, DATE '2026-08-26' + offset_days AS travel_date, offset_days,
       origin_id, destination_id
FROM (SELECT *, unnest(generate_series(1, 70, 3))::INTEGER AS offset_days FROM routes)
