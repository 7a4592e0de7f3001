-- The routes that the rules would add.
SELECT * FROM {{route_union}} ANTI JOIN routes USING (origin_id, destination_id)
