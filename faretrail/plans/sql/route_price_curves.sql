SELECT journey_id, point_no, days_in_advance, scrape_ts, price, origin_name, destination_name
FROM {{price_series}} JOIN {{route_labels}} USING (route_id)
WHERE route_id = 1
