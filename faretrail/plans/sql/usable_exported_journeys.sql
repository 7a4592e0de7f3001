-- The exported journeys that have an id, a known route and plausible times.
SELECT row_no, source_journey_id, route_id,
       try(to_timestamp(departure_epoch)) AS departure, try(to_timestamp(arrival_epoch)) AS arrival, token
FROM journey_exports SEMI JOIN routes USING (route_id)
WHERE source_journey_id IS NOT NULL
  AND departure_epoch BETWEEN 0 AND 9999999999 AND arrival_epoch BETWEEN 0 AND 9999999999
