SELECT route_id, count(*) AS offer_count, count(DISTINCT journey_id) AS journey_count,
       min(price) AS min_price, max(price) AS max_price,
       min(days_in_advance) AS min_days, max(days_in_advance) AS max_days,
       min_price::VARCHAR::DECIMAL(18, 2) || ' - ' || max_price::VARCHAR::DECIMAL(18, 2) AS price_range
FROM {{period_observations}}
GROUP BY route_id
