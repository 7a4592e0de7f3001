SELECT scrape_ts, route_id, travel_date, page_no, pos,
       CASE verdict WHEN 'bad_departure' THEN 'row' ELSE 'search' END AS scope,
       verdict AS reason, left(text, 1800) AS detail
FROM {{chain_results}}
WHERE before_cutoff AND before_abort AND verdict NOT IN ('accepted', 'late')
UNION
SELECT scrape_ts, route_id, travel_date, page_no, -1, 'search',
       CASE WHEN error_text IS NULL THEN 'no_journeys' ELSE 'request_failed' END, left(error_text, 1800)
FROM journey_pages JOIN {{search_outcomes}} USING (scrape_ts, route_id, travel_date)
WHERE outcome = 'failed' AND page_no = pages_read
