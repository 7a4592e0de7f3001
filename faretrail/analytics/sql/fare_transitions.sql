SELECT route_id, from_cents, to_cents, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY route_id, from_cents) AS probability
FROM {{fare_moves}}
GROUP BY route_id, from_cents, to_cents
