SELECT scrape_ts, route_id, travel_date, page_no, pos, departure, arrival FROM {{landed_results}}
