WITH named AS (
    SELECT * FROM (SELECT DISTINCT source_journey_id, route_id, departure, arrival FROM {{usable_exported_journeys}})
    QUALIFY count(*) OVER (PARTITION BY source_journey_id) = 1
), exported AS (
    SELECT * FROM offer_exports JOIN named USING (source_journey_id)
    WHERE scrape_epoch BETWEEN 0 AND 9999999999
    QUALIFY row_no = min(row_no) OVER (PARTITION BY route_id, departure, arrival, scrape_epoch)
), classed AS (
    SELECT own.route_id,
           CASE WHEN offer_id IS NULL THEN 'unmatched'
                WHEN own.price IS NULL AND partner.price IS NULL THEN 'both_unpriced'
                WHEN own.price IS NULL OR partner.price IS NULL THEN 'one_unpriced'
                WHEN own.currency IS DISTINCT FROM partner.currency THEN 'other_currency'
                WHEN round(own.price * 100) < round(partner.price * 100) THEN 'cheaper'
                WHEN round(own.price * 100) > round(partner.price * 100) THEN 'dearer'
                ELSE 'same_price' END AS class
    FROM exported own
    LEFT JOIN {{observations}} partner
        ON own.route_id = partner.route_id AND own.departure = partner.departure AND own.arrival = partner.arrival
       AND abs(epoch(scrape_ts) - scrape_epoch) <= 86400
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY abs(epoch(scrape_ts) - scrape_epoch), scrape_ts, offer_id) = 1
)
SELECT route_id, count(*) FILTER (class = 'unmatched') AS unmatched,
       count(*) FILTER (class = 'both_unpriced') AS both_unpriced,
       count(*) FILTER (class = 'one_unpriced') AS one_unpriced,
       count(*) FILTER (class = 'other_currency') AS other_currency,
       count(*) FILTER (class = 'cheaper') AS cheaper, count(*) FILTER (class = 'dearer') AS dearer,
       count(*) FILTER (class = 'same_price') AS same_price
FROM classed
GROUP BY route_id
