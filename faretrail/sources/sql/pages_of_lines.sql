-- The first good line of each page.
SELECT * EXCLUDE (line_id, status)
FROM {{parsed_page_lines}}
WHERE status = 'ok'
QUALIFY line_id = min(line_id) OVER (PARTITION BY scrape_ts, route_id, travel_date, page_no)
