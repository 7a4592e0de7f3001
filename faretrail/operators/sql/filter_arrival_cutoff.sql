SELECT scrape_ts, route_id, travel_date, page_no, pos, arrival, last_arrival
FROM {{landed_results}}
WHERE arrival < last_arrival
