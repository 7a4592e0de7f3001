WITH timed AS (
    SELECT offer_id, route_id, travel_date, scrape_ts, journey_id, price,
           (epoch(arrival) - epoch(departure))::BIGINT AS duration_seconds
    FROM {{observed_fares}}
)
SELECT * FROM timed this
WHERE NOT EXISTS (
    FROM timed other
    WHERE other.route_id = this.route_id AND other.travel_date = this.travel_date AND other.scrape_ts = this.scrape_ts
      AND other.price <= this.price AND other.duration_seconds <= this.duration_seconds
      AND (other.price < this.price OR other.duration_seconds < this.duration_seconds)
)
