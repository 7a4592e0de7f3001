-- Each fare beside its journey's previous one.
SELECT route_id, journey_id, scrape_ts, price,
       lag(price) OVER (PARTITION BY journey_id ORDER BY scrape_ts) AS previous_price,
       round(previous_price * 100)::BIGINT AS from_cents, round(price * 100)::BIGINT AS to_cents
FROM offers
WHERE price > 0 AND currency = 'EUR'
QUALIFY previous_price IS NOT NULL
