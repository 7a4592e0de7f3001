WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY journey_id ORDER BY scrape_ts)
           - row_number() OVER (PARTITION BY journey_id, price, currency ORDER BY scrape_ts) AS island
    FROM offers
)
SELECT journey_id, min(scrape_ts) AS valid_from, max(scrape_ts) AS last_seen,
       lead(min(scrape_ts)) OVER (PARTITION BY journey_id ORDER BY min(scrape_ts)) AS valid_to,
       price, currency, count(*) AS offer_count
FROM islands
GROUP BY journey_id, price, currency, island
