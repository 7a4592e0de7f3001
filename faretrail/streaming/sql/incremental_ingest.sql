SELECT route_id, departure, arrival, count(scrape_ts) AS offer_count, count(price) AS priced_count,
       min(scrape_ts) AS first_seen, max(scrape_ts) AS last_seen, last(price ORDER BY scrape_ts) AS last_price
FROM {{ingested_journeys}} LEFT JOIN {{ingest_snapshot}} USING (route_id, departure, arrival)
GROUP BY ALL
