WITH ends AS (
    SELECT offer_id, journey_id, route_id, scrape_ts AS closed, price AS closing,
           lag(scrape_ts) OVER journey AS opened, lag(price) OVER journey AS opening
    FROM offers
    WHERE price > 0 AND currency = 'EUR'
    WINDOW journey AS (PARTITION BY journey_id ORDER BY scrape_ts, offer_id)
), probed AS (
    SELECT DISTINCT journey_id, probe_ts, price FROM fare_probes WHERE price > 0 AND currency = 'EUR'
), gaps AS (
    SELECT route_id, opening, closing, min(price) AS lowest,
           [opening] || list(price ORDER BY probe_ts) || [closing] AS path
    FROM ends JOIN probed USING (journey_id)
    WHERE probe_ts > opened AND probe_ts < closed
    GROUP BY offer_id, route_id, opening, closing
)
SELECT route_id, count(*) AS gap_count, count(*) FILTER (opening <> closing) AS stored_changes,
       sum(len([step FOR step IN range(1, len(path)) IF path[step] <> path[step + 1]]))::BIGINT AS path_changes,
       count(*) FILTER (lowest < least(opening, closing)) AS dip_count,
       avg(1 - lowest / least(opening, closing)) FILTER (lowest < least(opening, closing)) AS mean_dip
FROM gaps
GROUP BY route_id
