-- Every offer that has a journey, on that journey's route, with its lead time.
SELECT offer_id, journey_id, journeys.route_id, scrape_ts, price, currency, payload, departure, arrival,
       timezone('Europe/Berlin', departure) AS local_departure, local_departure::DATE AS travel_date,
       floor((epoch(departure) - epoch(scrape_ts)) / 86400)::INTEGER AS days_in_advance,
       days_in_advance // 7 AS lead_week
FROM offers JOIN journeys USING (journey_id)
