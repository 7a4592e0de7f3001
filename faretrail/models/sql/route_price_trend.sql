SELECT route_id, count(*) AS offer_count, exp(regr_intercept(ln(price), days_in_advance)) AS price_at_departure,
       exp(-regr_slope(ln(price), days_in_advance)) AS daily_factor
FROM {{observed_fares}}
WHERE days_in_advance BETWEEN 0 AND 70
GROUP BY route_id
HAVING count(DISTINCT days_in_advance) > 1
