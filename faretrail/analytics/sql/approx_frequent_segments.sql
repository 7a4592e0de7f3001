SELECT ride ->> '$.origin.id' AS origin_id, ride ->> '$.destination.id' AS destination_id, count(*) AS ride_estimate
FROM (SELECT unnest(rides) AS ride FROM {{stored_documents}})
WHERE origin_id IS NOT NULL AND destination_id IS NOT NULL
GROUP BY origin_id, destination_id
QUALIFY count(*) >= sum(count(*)) OVER () * 0.0015::DOUBLE
