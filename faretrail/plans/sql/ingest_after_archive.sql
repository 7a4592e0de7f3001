-- What a store that was never archived holds after one ingest and one merge.
WITH seen AS (
    SELECT route_id, departure, arrival, count(*) AS offer_count, count(price) AS priced_count,
           min(price) AS min_price, max(scrape_ts) AS last_seen
    FROM (FROM {{ingest_snapshot}} UNION ALL BY NAME FROM {{offers_merged_after_ingest}})
    GROUP BY ALL
), given AS (
    SELECT route_id, departure, arrival, count(*) AS copies, min(journey_id) AS stored_journey_id
    FROM journeys
    GROUP BY ALL
)
SELECT route_id, departure, arrival, coalesce(copies, 1) AS journey_rows, stored_journey_id,
       CASE WHEN arrival < TIMESTAMPTZ '2026-08-01 00:00:00+02' THEN 'archive' ELSE 'live' END AS place,
       offer_count, priced_count, min_price, last_seen
FROM seen LEFT JOIN given USING (route_id, departure, arrival)
