WITH daily AS (
    SELECT journey_id, timezone('Europe/Berlin', scrape_ts)::DATE AS seen_on, price, currency
    FROM offers
    QUALIFY row_number() OVER (PARTITION BY journey_id, seen_on ORDER BY scrape_ts DESC) = 1
), calendar AS (
    SELECT journey_id, unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY))::DATE AS price_date
    FROM daily
    GROUP BY journey_id
)
SELECT calendar.journey_id, price_date, price, currency, (price_date - seen_on)::INTEGER AS age_days
FROM calendar ASOF JOIN daily ON calendar.journey_id = daily.journey_id AND price_date >= seen_on
