-- The results on chained pages with their verdicts, and where their search meets a stop of either kind.
WITH judged AS (
    SELECT scrape_ts, route_id, travel_date, page_no, pos, departure, arrival, token, price, currency, text,
           CASE WHEN document IS NULL THEN 'invalid_document'
                WHEN len(legs) = 0 THEN 'no_legs'
                WHEN arrival_text IS NULL THEN 'no_arrival'
                WHEN arrival IS NULL OR arrival >= last_arrival THEN 'late'
                WHEN lacks_station THEN 'no_station'
                WHEN departure IS NULL THEN 'bad_departure'
                ELSE 'accepted' END AS verdict
    FROM {{landed_results}} JOIN {{page_chain_audit}} USING (scrape_ts, route_id, travel_date, page_no)
    WHERE in_chain
)
SELECT *,
       coalesce(page_no <= min(page_no) FILTER (verdict = 'late') OVER search, true) AS before_cutoff,
       coalesce(
           [page_no, pos]
           <= min([page_no, pos]) FILTER (verdict NOT IN ('late', 'bad_departure', 'accepted')) OVER search,
           true
       ) AS before_abort
FROM judged
WINDOW search AS (PARTITION BY scrape_ts, route_id, travel_date)
