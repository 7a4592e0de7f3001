WITH lowest AS (
    SELECT route_id, origin_id, destination_id, scrape_ts, travel_date, min(price) AS fare
    FROM {{observed_fares}} JOIN routes USING (route_id)
    GROUP BY ALL
)
SELECT there.route_id, back.route_id AS reverse_route_id, count(*) AS match_count,
       count(*) FILTER (there.fare < back.fare) AS cheaper_count,
       count(*) FILTER (there.fare > back.fare) AS dearer_count,
       avg(there.fare) AS mean_fare, avg(back.fare) AS reverse_mean_fare
FROM lowest there JOIN lowest back USING (scrape_ts, travel_date)
WHERE back.origin_id = there.destination_id AND back.destination_id = there.origin_id
  AND there.route_id < back.route_id
GROUP BY ALL
