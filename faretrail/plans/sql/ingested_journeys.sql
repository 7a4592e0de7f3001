-- The stored journeys and those that the landed pages add, without ids.
SELECT route_id, departure, arrival, token, false AS is_new FROM journeys
UNION ALL
SELECT *, true FROM {{sighted_journeys}} ANTI JOIN journeys USING (route_id, departure, arrival)
