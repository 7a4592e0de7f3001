SELECT route_id, to_timestamp((floor(epoch(scrape_ts) / 86400) - days_back) * 86400) AS window_start,
       count(*) AS offer_count, min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM (SELECT route_id, scrape_ts, price, unnest(range(7)) AS days_back FROM offers WHERE price IS NOT NULL)
GROUP BY ALL
