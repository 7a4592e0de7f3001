-- The usable exported journeys with the token that the store ends up with, without new ids.
SELECT row_no, source_journey_id, route_id, departure, arrival,
       CASE WHEN journey_id IS NOT NULL THEN journeys.token
            ELSE first_value(exported.token) OVER (PARTITION BY route_id, departure, arrival ORDER BY row_no)
       END AS token,
       journey_id AS stored_journey_id
FROM {{usable_exported_journeys}} exported LEFT JOIN journeys USING (route_id, departure, arrival)
