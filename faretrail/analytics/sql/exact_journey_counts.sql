-- What the daily sketches estimate: each route's priced offers and distinct journeys per period.
SELECT route_id, period, count(*) AS offer_count, count(DISTINCT journey_id) AS journey_count
FROM (
    SELECT route_id, journey_id, unnest([strftime(timezone('UTC', scrape_ts), '%Y-%m'), 'ALL']) AS period
    FROM offers
    WHERE price IS NOT NULL
)
GROUP BY ALL
