-- The held-out offers that get a chance of rising, with what really happened next.
SELECT offer_id, journey_id, days_in_advance,
       lead(price) OVER (PARTITION BY journey_id ORDER BY scrape_ts) > price AS rose
FROM {{observed_fares}}
WHERE days_in_advance BETWEEN 0 AND 70
QUALIFY rose IS NOT NULL AND scrape_ts >= TIMESTAMPTZ '2026-07-06 00:00:00+02'
