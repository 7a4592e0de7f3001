SELECT *, offer_count / sum(offer_count) OVER (PARTITION BY route_id, days_in_advance) AS share
FROM (
    SELECT route_id, days_in_advance, floor(price / 5)::BIGINT * 5 AS price_from,
           count(*) AS offer_count, count(DISTINCT journey_id) AS journey_count
    FROM {{period_observations}}
    GROUP BY ALL
)
