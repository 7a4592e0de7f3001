SELECT journey_id, route_id, min(price) AS best_price,
       first(scrape_ts ORDER BY price, scrape_ts DESC) AS best_seen,
       first(days_in_advance ORDER BY price, scrape_ts DESC) AS best_days,
       first(price ORDER BY scrape_ts) AS first_price, last(price ORDER BY scrape_ts) AS last_price,
       last(cents ORDER BY scrape_ts) - min(cents) AS saving_cents
FROM {{observed_fares}}
WHERE scrape_ts <= departure
GROUP BY ALL
