SELECT route_id, days_in_advance, count(*) AS offer_count, avg(price) AS mean_price,
       quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.9) AS p90
FROM {{observations}}
WHERE price IS NOT NULL AND days_in_advance BETWEEN 0 AND 70
GROUP BY ALL
