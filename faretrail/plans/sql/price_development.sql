SELECT journey_id, scrape_ts, route_id, origin_name, destination_name, departure, days_in_advance, price, currency
FROM {{period_observations}} JOIN {{route_labels}} USING (route_id)
