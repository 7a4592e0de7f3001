SELECT scrape_ts, route_id, travel_date, page_no, pos, journey_id
FROM {{accepted_results}} JOIN journeys USING (route_id, departure, arrival)
