SELECT DISTINCT scrape_ts, route_id, travel_date,
       timezone('Europe/Berlin', travel_date + TIME '08:00:00') AS first_departure,
       timezone('Europe/Berlin', travel_date + TIME '20:15:00') AS last_arrival
FROM journey_pages
