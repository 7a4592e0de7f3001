-- Each run's first offer for each journey on the landed pages.
SELECT route_id, departure, arrival, run AS scrape_ts,
       first(price ORDER BY seen_no) AS price, first(currency ORDER BY seen_no) AS currency
FROM {{accepted_results}}
GROUP BY route_id, departure, arrival, run
