SELECT journey_id, offer_id, route_id, scrape_ts, price, currency, count(*) OVER journey AS offer_count
FROM offers
WINDOW journey AS (PARTITION BY journey_id)
QUALIFY scrape_ts = max(scrape_ts) OVER journey
