SELECT journey_id, scrape_ts, route_id, departure, price, currency FROM {{observations}}
