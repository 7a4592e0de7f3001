WITH named AS (
    SELECT * FROM (SELECT DISTINCT source_journey_id, route_id, departure, arrival FROM {{usable_exported_journeys}})
    QUALIFY count(*) OVER (PARTITION BY source_journey_id) = 1
), keyed AS (
    SELECT row_no, route_id, departure, arrival, try(to_timestamp(scrape_epoch)) AS scrape_ts,
           first_value({row_no: row_no, price: price, currency: currency})
               OVER (PARTITION BY route_id, departure, arrival, scrape_epoch ORDER BY row_no) AS winner
    FROM offer_exports JOIN named USING (source_journey_id)
    WHERE scrape_epoch BETWEEN 0 AND 9999999999
)
SELECT row_no,
       CASE WHEN offer_id IS NOT NULL THEN 'known' WHEN row_no = winner.row_no THEN 'inserted' ELSE 'repeat' END
           AS outcome,
       route_id, departure, arrival, scrape_ts,
       CASE WHEN offer_id IS NULL THEN winner.price ELSE price END AS price,
       CASE WHEN offer_id IS NULL THEN winner.currency ELSE currency END AS currency
FROM keyed LEFT JOIN {{observations}} USING (route_id, departure, arrival, scrape_ts)
UNION ALL BY NAME
SELECT row_no, 'rejected' AS outcome FROM offer_exports ANTI JOIN keyed USING (row_no)
