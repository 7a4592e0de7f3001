SELECT scrape_ts, route_id, travel_date, page_no, pos, scope, reason,
       CASE WHEN scope = 'row' THEN arrival END AS arrival, detail
FROM {{reject_log}} LEFT JOIN {{chain_results}} USING (scrape_ts, route_id, travel_date, page_no, pos)
WHERE reason <> 'request_failed'
  AND NOT (route_id = 1 AND travel_date = timezone('Europe/Berlin', scrape_ts)::DATE + 60)
