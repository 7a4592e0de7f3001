-- The distinct journeys on the landed pages, each with its first token.
SELECT route_id, departure, arrival, first(token ORDER BY seen_no) AS token
FROM {{accepted_results}}
GROUP BY ALL
