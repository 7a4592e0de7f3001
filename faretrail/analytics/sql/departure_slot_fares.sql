SELECT isodow(local_departure)::INTEGER AS weekday, hour(local_departure)::INTEGER AS departure_hour,
       count(*) AS offer_count, count(DISTINCT route_id) AS route_count,
       avg(price) AS mean_price, avg(ratio) AS mean_ratio
FROM (
    SELECT *, price / avg(price) OVER (PARTITION BY route_id, lead_week) AS ratio
    FROM {{observed_fares}}
    WHERE days_in_advance BETWEEN 0 AND 70
)
GROUP BY ALL
