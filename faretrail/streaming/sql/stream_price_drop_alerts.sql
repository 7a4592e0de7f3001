WITH fares AS (
    SELECT journey_id, scrape_ts, route_id, round(price * 100)::BIGINT AS price_cents
    FROM offers
    WHERE price > 0 AND currency = 'EUR'
)
SELECT this.*, min(earlier.price_cents) AS previous_low_cents
FROM fares this JOIN fares earlier ON earlier.journey_id = this.journey_id AND earlier.scrape_ts < this.scrape_ts
GROUP BY this.journey_id, this.scrape_ts, this.route_id, this.price_cents
HAVING this.price_cents * 10 <= previous_low_cents * 9
