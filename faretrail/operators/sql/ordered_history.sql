SELECT row_number() OVER (ORDER BY journey_id, scrape_ts) AS row_no, journey_id, scrape_ts, price, currency, departure
FROM {{period_observations}}
