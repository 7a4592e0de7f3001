SELECT scrape_ts, route_id, travel_date, page_no, pos, verdict FROM {{chain_results}} WHERE before_abort
