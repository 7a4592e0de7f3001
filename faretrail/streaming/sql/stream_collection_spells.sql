WITH runs AS (
    SELECT route_id, scrape_ts, count(*) AS offers, count(price) AS priced,
           epoch(scrape_ts) - epoch(lag(scrape_ts) OVER (PARTITION BY route_id ORDER BY scrape_ts)) AS pause
    FROM offers
    GROUP BY route_id, scrape_ts
), spells AS (
    SELECT *, count(*) FILTER (pause > 84 * 3600) OVER (PARTITION BY route_id ORDER BY scrape_ts) AS spell FROM runs
)
SELECT route_id, min(scrape_ts) AS first_seen, max(scrape_ts) AS last_seen,
       sum(offers)::BIGINT AS offer_count, sum(priced)::BIGINT AS priced_count
FROM spells
GROUP BY route_id, spell
