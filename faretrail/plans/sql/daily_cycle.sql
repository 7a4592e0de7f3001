-- The inner report sees the tables as the day leaves them.
WITH renamed AS (SELECT station_id, station_name FROM {{station_sync}}),
all_journeys AS MATERIALIZED (SELECT *, row_number() OVER () AS journey_id FROM {{ingested_journeys}}),
all_offers AS MATERIALIZED (
    SELECT offer.*, row_number() OVER () AS offer_id, journey_id, NULL AS payload
    FROM {{ingest_snapshot}} offer JOIN all_journeys USING (route_id, departure, arrival)
), reported AS (
    WITH stations AS (FROM renamed), journeys AS (FROM all_journeys),
         offers AS (SELECT * EXCLUDE (departure, arrival, is_new) FROM all_offers)
    FROM {{price_report}}
)
SELECT route_id, coalesce(new_journeys, 0) AS new_journeys, coalesce(new_offers, 0) AS new_offers,
       coalesce(reject_count, 0) AS reject_count, caption, offer_count, journey_count, min_price, max_price
FROM routes
LEFT JOIN (SELECT route_id, count(*) AS new_journeys FROM all_journeys WHERE is_new GROUP BY ALL) USING (route_id)
LEFT JOIN (SELECT route_id, count(*) AS new_offers FROM all_offers WHERE is_new GROUP BY ALL) USING (route_id)
LEFT JOIN (SELECT route_id, count(*) AS reject_count FROM {{reject_log}} GROUP BY ALL) USING (route_id)
LEFT JOIN reported USING (route_id)
