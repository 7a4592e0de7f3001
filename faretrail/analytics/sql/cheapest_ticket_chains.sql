WITH RECURSIVE costs AS (
    SELECT origin_id, destination_id, min(round(price * 100))::BIGINT AS cents
    FROM offers JOIN routes USING (route_id)
    WHERE price > 0 AND currency = 'EUR'
    GROUP BY ALL
), best(hub_id, station_id, cost) USING KEY (hub_id, station_id) AS (
    SELECT station_id, station_id, [0, 0]::BIGINT[]
    FROM stations SEMI JOIN route_rules ON station_name = origin_name
    UNION ALL
    SELECT best.hub_id, destination_id, min([best.cost[1] + cents, best.cost[2] + 1])
    FROM best
    JOIN costs ON origin_id = best.station_id
    LEFT JOIN recurring.best known ON known.hub_id = best.hub_id AND known.station_id = destination_id
    WHERE known.cost IS NULL OR [best.cost[1] + cents, best.cost[2] + 1] < known.cost
    GROUP BY best.hub_id, destination_id
)
SELECT hub_id, station_id, cost[1] AS total_cents, cost[2]::INTEGER AS tickets FROM best WHERE station_id <> hub_id
