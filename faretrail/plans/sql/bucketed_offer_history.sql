SELECT journey_id, scrape_ts, price, currency, route_id, departure, days_in_advance,
       (row_number() OVER journey)::INTEGER AS observation_no, lag(price) OVER journey AS previous_price
FROM {{observations}}
WINDOW journey AS (PARTITION BY journey_id ORDER BY scrape_ts)
