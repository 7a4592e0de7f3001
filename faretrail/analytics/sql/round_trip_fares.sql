WITH fares AS (
    SELECT *
    FROM {{observed_fares}}
    JOIN (SELECT journey_id, max(scrape_ts) AS scrape_ts FROM offers GROUP BY ALL) USING (journey_id, scrape_ts)
    JOIN routes USING (route_id)
)
SELECT there.journey_id, there.route_id, back.journey_id AS return_journey_id, back.departure AS return_departure,
       there.cents + back.cents AS total_cents
FROM fares there
JOIN fares back ON back.origin_id = there.destination_id AND back.destination_id = there.origin_id
WHERE back.journey_id <> there.journey_id
  AND epoch(back.departure) - epoch(there.arrival) BETWEEN 2 * 3600 AND 168 * 3600
QUALIFY row_number() OVER (PARTITION BY there.journey_id ORDER BY back.cents, back.departure, back.journey_id) = 1
