-- Every raw line with its status and, where that is 'ok', its page.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS line
    FROM page_lines
), texts AS (
    SELECT *,
           CASE WHEN json_type(line, '$.scrape_ts') = 'VARCHAR' THEN line ->> '$.scrape_ts' END AS run_text,
           CASE WHEN json_type(line, '$.travel_date') = 'VARCHAR' THEN line ->> '$.travel_date' END AS date_text
    FROM objects
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(run_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(run_text AS TIMESTAMPTZ) END AS scrape_ts,
           CASE WHEN json_type(line, '$.route_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(line ->> '$.route_id' AS BIGINT) END AS route_id,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
                THEN try_cast(date_text AS DATE) END AS travel_date,
           CASE WHEN json_type(line, '$.page_no') = 'UBIGINT'
                THEN try_cast(line ->> '$.page_no' AS INTEGER) END AS page_no
    FROM texts
), judged AS (
    SELECT *,
           CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
                WHEN line IS NULL THEN 'corrupt'
                WHEN scrape_ts IS NULL OR route_id IS NULL OR travel_date IS NULL OR page_no IS NULL THEN 'invalid'
                ELSE 'ok' END AS status
    FROM typed
), good AS (
    SELECT line_id, scrape_ts, route_id, travel_date, page_no,
           CASE WHEN json_type(line, '$.laterThan') = 'VARCHAR' THEN line ->> '$.laterThan' END AS later_than,
           CASE WHEN json_type(line, '$.laterRef') = 'VARCHAR' THEN line ->> '$.laterRef' END AS later_ref,
           CASE WHEN json_type(line, '$.error') = 'VARCHAR' THEN line ->> '$.error' END AS error_text,
           CASE WHEN json_type(line, '$.journeys') = 'ARRAY'
                THEN [document::VARCHAR FOR document IN json_extract(line, '$.journeys[*]')] END AS journeys
    FROM judged
    WHERE status = 'ok'
)
SELECT line_id, status, good.* EXCLUDE (line_id) FROM judged LEFT JOIN good USING (line_id)
