SELECT CASE grouping(origin, destination, month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'route' WHEN 3 THEN 'origin' ELSE 'network' END AS group_level,
       coalesce(origin, 'ALL') AS origin_id, coalesce(destination, 'ALL') AS destination_id,
       coalesce(month, 'ALL') AS travel_month, count(*) AS offer_count,
       count(DISTINCT journey_id) AS journey_count, count(DISTINCT scrape_ts) AS run_count,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM (
    SELECT origin_id AS origin, destination_id AS destination, strftime(travel_date, '%Y-%m') AS month,
           journey_id, scrape_ts, price
    FROM {{observed_fares}} JOIN routes USING (route_id)
)
GROUP BY ROLLUP (origin, destination, month)
HAVING offer_count > 0
