SELECT route_id, departure, arrival, run AS scrape_ts,
       first(price ORDER BY seen_no) AS kept_price, min(price) AS best_price, count(*) AS sightings
FROM {{accepted_results}}
GROUP BY route_id, departure, arrival, run
HAVING best_price IS NOT NULL AND (kept_price IS NULL OR kept_price > best_price)
