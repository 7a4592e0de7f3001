SELECT DISTINCT scrape_ts, route_id, travel_date, page_no,
       split_part(left(error_text, 1800), chr(10), 1) AS headline, left(error_text, 1800) AS detail
FROM journey_pages
WHERE error_text IS NOT NULL
  AND NOT (route_id = 1 AND travel_date = timezone('Europe/Berlin', scrape_ts)::DATE + 60)
