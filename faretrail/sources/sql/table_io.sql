SELECT journey_id, route_id, departure, arrival, token,
       origin.station_name AS origin_name, destination.station_name AS destination_name,
       offer_id, scrape_ts, price, currency, md5(payload) AS payload_md5
FROM journeys
LEFT JOIN routes USING (route_id)
LEFT JOIN stations origin ON origin.station_id = origin_id
LEFT JOIN stations destination ON destination.station_id = destination_id
FULL JOIN (SELECT * EXCLUDE (route_id) FROM offers) USING (journey_id)
