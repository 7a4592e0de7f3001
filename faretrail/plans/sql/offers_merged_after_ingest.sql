-- The exported offers that are new once the landed pages have been taken in.
SELECT route_id, departure, arrival, scrape_ts, price
FROM {{merge_exported_offers}} ANTI JOIN {{sighted_offers}} USING (route_id, departure, arrival, scrape_ts)
WHERE outcome = 'inserted'
