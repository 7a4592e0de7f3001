SELECT * FROM {{sighted_offers}} ANTI JOIN {{observations}} USING (route_id, departure, arrival, scrape_ts)
