SELECT route_id,
       (SELECT station_name FROM stations WHERE station_id = origin_id) AS origin_name,
       (SELECT station_name FROM stations WHERE station_id = destination_id) AS destination_name,
       (SELECT count(*) FROM journeys WHERE journeys.route_id = routes.route_id) AS journey_count,
       coalesce(offer_count, 0) AS offer_count, last_seen,
       floor((epoch((SELECT max(scrape_ts) FROM offers)) - epoch(last_seen)) / 86400)::INTEGER AS days_stale
FROM routes
LEFT JOIN (SELECT route_id, count(*) AS offer_count, max(scrape_ts) AS last_seen FROM offers GROUP BY ALL)
    USING (route_id)
