WITH latest AS (
    SELECT offer_id, route_id FROM offers WHERE payload IS NOT NULL
    QUALIFY scrape_ts = max(scrape_ts) OVER (PARTITION BY journey_id)
), changes AS (
    SELECT route_id, rides[place] ->> '$.destination.id' AS station_id,
           [CASE WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                 THEN floor(epoch(try_cast(stated AS TIMESTAMPTZ)))::BIGINT END
            FOR stated IN [rides[place] ->> '$.plannedArrival', rides[place + 1] ->> '$.plannedDeparture']] AS times,
           times[2] - times[1] AS wait
    FROM (SELECT *, unnest(range(1, len(rides))) AS place FROM latest JOIN {{stored_documents}} USING (offer_id))
)
SELECT station_id, count(*) AS change_count, count(DISTINCT route_id) AS route_count,
       count(*) FILTER (wait < 300) AS tight_count, min(wait) AS min_wait, max(wait) AS max_wait,
       median(wait) AS median_wait
FROM changes
WHERE station_id IS NOT NULL AND wait IS NOT NULL
GROUP BY station_id
