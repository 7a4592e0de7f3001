WITH placed AS (
    SELECT *,
           count(price) OVER (PARTITION BY journey_id ORDER BY scrape_ts) > 0 AS earlier,
           count(price) OVER (PARTITION BY journey_id ORDER BY scrape_ts DESC) > 0 AS later
    FROM {{observations}}
)
SELECT route_id, lead_week, count(price) AS priced,
       count(*) FILTER (NOT earlier AND NOT later) AS never_priced,
       count(*) FILTER (NOT earlier AND later) AS not_yet,
       count(*) FILTER (earlier AND NOT later) AS withdrawn,
       count(*) FILTER (earlier AND later AND price IS NULL) AS interrupted
FROM placed
WHERE days_in_advance BETWEEN 0 AND 70
GROUP BY ALL
