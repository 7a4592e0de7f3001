SELECT scrape_ts, route_id, travel_date, page_no, pos, token, departure, arrival, price, currency,
       len(legs)::INTEGER AS leg_count, len(rides)::INTEGER AS ride_count
FROM {{landed_results}}
