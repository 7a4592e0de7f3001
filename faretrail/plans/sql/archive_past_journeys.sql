WITH texts AS (
    SELECT journey_id, count(*) AS documents, sum(strlen(payload)) AS bytes
    FROM (SELECT DISTINCT journey_id, payload FROM offers WHERE payload IS NOT NULL)
    GROUP BY ALL
), totals AS (
    SELECT journey_id, journeys.route_id,
           CASE WHEN arrival < TIMESTAMPTZ '2026-08-01 00:00:00+02' THEN 'archive' ELSE 'live' END AS place,
           count(offer_id) AS offer_count, count(price) AS priced_count, max(scrape_ts) AS last_seen,
           coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, count(payload) AS payloads
    FROM journeys LEFT JOIN offers USING (journey_id)
    GROUP BY ALL
)
SELECT totals.* EXCLUDE (payloads),
       CASE place WHEN 'live' THEN payloads ELSE coalesce(documents, 0) END AS held_payloads,
       CASE place WHEN 'live' THEN payload_bytes ELSE coalesce(bytes, 0) END::BIGINT AS held_bytes
FROM totals LEFT JOIN texts USING (journey_id)
