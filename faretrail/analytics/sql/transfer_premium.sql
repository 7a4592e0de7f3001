WITH described AS (
    SELECT *, (len(rides) - 1)::INTEGER AS transfers,
           list_distinct([coalesce(ride ->> '$.line.product', 'unknown') FOR ride IN rides]) AS kinds
    FROM {{observed_fares}} JOIN {{stored_documents}} USING (offer_id)
    WHERE scrape_ts <= departure AND len(rides) > 0
)
SELECT route_id, transfers, array_to_string(list_sort(kinds), '+') AS products,
       count(*) AS offer_count, count(DISTINCT journey_id) AS journey_count, min(price) AS min_price,
       avg(price) AS mean_price, avg((epoch(arrival) - epoch(departure)) / 60) AS mean_minutes
FROM described
GROUP BY route_id, transfers, products
