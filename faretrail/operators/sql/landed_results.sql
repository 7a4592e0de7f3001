-- Every result of every distinct page, with its document taken apart.
WITH listed AS (
    SELECT scrape_ts, route_id, travel_date, page_no,
           (generate_subscripts(journeys, 1) - 1)::INTEGER AS pos, unnest(journeys) AS text
    FROM (SELECT DISTINCT * FROM journey_pages)
), documents AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS document FROM listed
), legged AS (
    SELECT *, coalesce(json_extract(document, '$.legs[*]'), []) AS legs FROM documents
), timed AS (
    SELECT *, legs[-1] ->> '$.plannedArrival' AS arrival_text,
           [leg FOR leg IN legs IF json_extract(leg, '$.walking')::VARCHAR IS DISTINCT FROM 'true'] AS rides,
           [CASE WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                 THEN try_cast(regexp_replace(stated, '\.\d+', '') AS TIMESTAMPTZ) END
            FOR stated IN [legs[1] ->> '$.plannedDeparture', legs[-1] ->> '$.plannedArrival']] AS times
    FROM legged
)
SELECT * EXCLUDE (times), times[1] AS departure, times[2] AS arrival,
       timezone('Europe/Berlin', travel_date + TIME '20:15:00') AS last_arrival,
       document ->> '$.refreshToken' AS token,
       (document ->> '$.price.amount')::DOUBLE AS price,
       document ->> '$.price.currency' AS currency,
       len([1 FOR ride IN rides IF (ride ->> '$.origin') IS NULL OR (ride ->> '$.destination') IS NULL]) > 0
           AS lacks_station
FROM timed
