WITH leads AS (
    SELECT journey_id, journeys.route_id, price, (epoch(departure) - epoch(scrape_ts)) / 86400 AS days
    FROM journeys LEFT JOIN offers USING (journey_id)
)
SELECT journey_id, route_id,
       first(price ORDER BY days) FILTER (days BETWEEN 60 AND 67) AS price_60d,
       first(price ORDER BY days) FILTER (days BETWEEN 30 AND 37) AS price_30d,
       first(price ORDER BY days) FILTER (days BETWEEN 14 AND 21) AS price_14d,
       first(price ORDER BY days) FILTER (days BETWEEN 7 AND 14) AS price_7d,
       first(price ORDER BY days) FILTER (days BETWEEN 1 AND 8) AS price_1d
FROM leads
GROUP BY ALL
