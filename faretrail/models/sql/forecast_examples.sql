-- The held-out offers that get a forecast, with the final fare that it should come close to.
SELECT offer_id, journey_id, days_in_advance, price,
       arg_max(price, scrape_ts) FILTER (days_in_advance BETWEEN 0 AND 3) OVER (PARTITION BY journey_id) AS final_price
FROM {{observed_fares}}
WHERE travel_date >= DATE '2026-07-25'
QUALIFY final_price IS NOT NULL AND days_in_advance BETWEEN 14 AND 70
