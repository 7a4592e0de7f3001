-- The stored routes and those that the rules add, without ids.
SELECT origin_id, destination_id, NULL::BIGINT AS rule_no FROM routes
UNION ALL
SELECT * FROM {{unstored_pairs}}
