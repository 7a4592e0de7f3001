SELECT scrape_ts, route_id, travel_date, page_no, pos, departure, arrival,
       greatest(len(rides) - 1, 0)::INTEGER AS transfers
FROM {{landed_results}}
WHERE departure >= timezone('Europe/Berlin', travel_date + TIME '08:00:00') AND arrival < last_arrival
  AND transfers <= 3
