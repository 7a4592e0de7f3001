-- The offers whose payload is a JSON object, with its legs and rides.
WITH objects AS (
    SELECT offer_id, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS document
    FROM offers
), legged AS (
    SELECT *, json_extract(document, '$.legs[*]') AS legs FROM objects WHERE document IS NOT NULL
)
SELECT *, [leg FOR leg IN legs IF json_extract(leg, '$.walking')::VARCHAR IS DISTINCT FROM 'true'] AS rides
FROM legged
