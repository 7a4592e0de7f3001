-- Each offer under the catch-up that follows the step which stored it.
SELECT catch_up, route_id, timezone('UTC', scrape_ts)::DATE AS scrape_date, count(*) AS offer_count,
       count(price) AS priced_count, min(price) AS min_price, max(price) AS max_price
FROM (
    SELECT 1 AS catch_up, route_id, scrape_ts, price FROM offers
    UNION ALL
    SELECT 2, route_id, scrape_ts, price FROM {{insert_offers}}
    UNION ALL
    SELECT 3, route_id, scrape_ts, price FROM {{offers_merged_after_ingest}}
)
GROUP BY ALL
