WITH met AS (
    SELECT scrape_ts, route_id, travel_date,
           count(*) FILTER (verdict = 'accepted') AS accepted,
           count(*) FILTER (verdict = 'late') AS late,
           bool_or(verdict NOT IN ('accepted', 'late', 'bad_departure')) AS aborted,
           min(page_no) FILTER (verdict NOT IN ('accepted', 'bad_departure')) AS last_page
    FROM {{chain_results}}
    WHERE before_cutoff AND before_abort
    GROUP BY ALL
), chains AS (
    SELECT scrape_ts, route_id, travel_date, count(*) AS pages_landed, count(*) FILTER (in_chain) AS chained,
           arg_min(fault, page_no) FILTER (NOT in_chain) AS first_fault
    FROM {{page_chain_audit}}
    GROUP BY ALL
)
SELECT scrape_ts, route_id, travel_date,
       CASE WHEN aborted THEN 'aborted'
            WHEN late > 0 THEN 'complete'
            WHEN first_fault IN ('error', 'no_journeys') THEN 'failed'
            ELSE 'truncated' END AS outcome,
       pages_landed, coalesce(last_page + 1, chained) AS pages_read,
       coalesce(accepted, 0) AS accepted, coalesce(late, 0) AS late
FROM chains LEFT JOIN met USING (scrape_ts, route_id, travel_date)
