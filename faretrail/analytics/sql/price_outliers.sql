SELECT offer_id, route_id, currency, lead_week, price, median(price) OVER peers AS median_price,
       CASE WHEN price > 4 * median_price THEN 'high' WHEN price < median_price / 4 THEN 'low' END AS side
FROM {{observations}}
WHERE price IS NOT NULL AND days_in_advance BETWEEN 0 AND 70
WINDOW peers AS (PARTITION BY route_id, currency, lead_week)
QUALIFY count(*) OVER peers >= 10 AND side IS NOT NULL
