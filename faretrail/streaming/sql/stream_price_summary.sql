SELECT route_id, days_in_advance, count(*) AS offer_count, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price, max(scrape_ts) AS last_seen
FROM {{observations}}
WHERE price IS NOT NULL
GROUP BY ALL
