SELECT scrape_ts, count(DISTINCT route_id) AS route_count, count(DISTINCT (route_id, travel_date)) AS search_count,
       count(*) AS page_count, sum(deliveries - 1)::BIGINT AS repeated_rows,
       coalesce(sum(len(journeys)), 0)::BIGINT AS result_count,
       count(DISTINCT (route_id, travel_date)) FILTER (error_text IS NOT NULL OR journeys IS NULL) AS failed_searches,
       CASE failed_searches WHEN 0 THEN 'ok' WHEN search_count THEN 'failed' ELSE 'partial' END AS status
FROM (SELECT *, count(*) AS deliveries FROM journey_pages GROUP BY ALL)
GROUP BY scrape_ts
