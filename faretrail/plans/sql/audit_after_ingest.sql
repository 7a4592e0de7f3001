-- An ingest keeps every rule but one: it does not check the routes of the journeys that it adds.
SELECT table_name, violation,
       breaches + CASE violation WHEN 'unknown_route_id' THEN (
           SELECT count(*) FROM {{ingested_journeys}} ANTI JOIN routes USING (route_id) WHERE is_new
       ) ELSE 0 END AS breaches
FROM {{store_audit}}
