SELECT table_name, violation, breaches::BIGINT AS breaches
FROM (VALUES
    ('stations', 'null_field', (SELECT count(*) FROM stations
        WHERE station_id IS NULL OR station_name IS NULL)),
    ('stations', 'repeated_id', (SELECT count(*) - count(DISTINCT station_id) FROM stations)),
    ('stations', 'repeated_key', (SELECT count(*) - count(DISTINCT station_name) FROM stations)),
    ('routes', 'null_field', (SELECT count(*) FROM routes
        WHERE route_id IS NULL OR origin_id IS NULL OR destination_id IS NULL)),
    ('routes', 'repeated_id', (SELECT count(*) - count(DISTINCT route_id) FROM routes)),
    ('routes', 'repeated_key', (SELECT count(*) - count(DISTINCT (origin_id, destination_id)) FROM routes)),
    ('routes', 'unknown_origin_id', (SELECT count(*) FROM routes ANTI JOIN stations ON origin_id = station_id)),
    ('routes', 'unknown_destination_id',
        (SELECT count(*) FROM routes ANTI JOIN stations ON destination_id = station_id)),
    ('journeys', 'null_field', (SELECT count(*) FROM journeys
        WHERE journey_id IS NULL OR route_id IS NULL OR departure IS NULL OR arrival IS NULL)),
    ('journeys', 'repeated_id', (SELECT count(*) - count(DISTINCT journey_id) FROM journeys)),
    ('journeys', 'repeated_key', (SELECT count(*) - count(DISTINCT (route_id, departure, arrival)) FROM journeys)),
    ('journeys', 'unknown_route_id', (SELECT count(*) FROM journeys ANTI JOIN routes USING (route_id))),
    ('offers', 'null_field', (SELECT count(*) FROM offers
        WHERE offer_id IS NULL OR journey_id IS NULL OR route_id IS NULL OR scrape_ts IS NULL)),
    ('offers', 'repeated_id', (SELECT count(*) - count(DISTINCT offer_id) FROM offers)),
    ('offers', 'repeated_key', (SELECT count(*) - count(DISTINCT (journey_id, scrape_ts)) FROM offers)),
    ('offers', 'unknown_journey_id', (SELECT count(*) FROM offers ANTI JOIN journeys USING (journey_id)))
) AS rules(table_name, violation, breaches)
