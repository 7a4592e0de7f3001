SELECT DISTINCT scrape_ts, route_id, travel_date, page_no, later_than, later_ref
FROM journey_pages JOIN {{page_chain_audit}} USING (scrape_ts, route_id, travel_date, page_no)
WHERE in_chain
