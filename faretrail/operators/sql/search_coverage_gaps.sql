WITH worked AS (
    SELECT DISTINCT scrape_ts, route_id, timezone('Europe/Berlin', scrape_ts)::DATE AS run_date
    FROM journey_pages
    WHERE list_contains(generate_series(1, 70, 3), travel_date - run_date)
), planned AS (
    SELECT *, run_date + offset_days AS travel_date
    FROM (SELECT *, unnest(generate_series(1, 70, 3))::INTEGER AS offset_days FROM worked)
)
SELECT scrape_ts, route_id, travel_date, offset_days,
       CASE WHEN count(page_no) = 0 THEN 'not_landed'
            WHEN min(page_no) > 0 THEN 'first_page_lost'
            ELSE 'first_page_failed' END AS reason
FROM planned LEFT JOIN journey_pages USING (scrape_ts, route_id, travel_date)
GROUP BY scrape_ts, route_id, travel_date, offset_days
HAVING count(*) FILTER (page_no = 0 AND error_text IS NULL AND journeys IS NOT NULL) = 0
