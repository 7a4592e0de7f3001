WITH pages AS (
    SELECT *, count(*) AS deliveries FROM journey_pages GROUP BY ALL
), faults AS (
    SELECT page.scrape_ts, page.route_id, page.travel_date, page.page_no, page.deliveries,
           CASE WHEN page.page_no > 0 AND previous.page_no IS NULL THEN 'gap'
                WHEN page.page_no > 0 AND NOT coalesce(page.later_than = previous.later_ref, false) THEN 'cursor'
                WHEN page.error_text IS NOT NULL THEN 'error'
                WHEN page.journeys IS NULL THEN 'no_journeys' END AS fault
    FROM pages page
    LEFT JOIN pages previous
      ON previous.scrape_ts = page.scrape_ts AND previous.route_id = page.route_id
     AND previous.travel_date = page.travel_date AND previous.page_no = page.page_no - 1
)
SELECT *, count(fault) OVER (PARTITION BY scrape_ts, route_id, travel_date ORDER BY page_no) = 0 AS in_chain
FROM faults
