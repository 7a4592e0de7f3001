SELECT scrape_ts, route_id, travel_date, page_no, pos, token, price, currency FROM {{landed_results}}
