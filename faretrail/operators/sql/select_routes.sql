SELECT 'full' AS run_mode, * FROM routes
UNION ALL
SELECT 'debug', * FROM routes WHERE route_id = 1
