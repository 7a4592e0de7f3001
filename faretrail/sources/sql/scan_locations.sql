WITH ranked AS (
    SELECT *, unnest(CASE WHEN len(locations) > 0 THEN generate_series(1, len(locations)) ELSE [0] END) AS place
    FROM (SELECT DISTINCT * FROM location_lookups)
), candidates AS (
    SELECT lookup_id, place::INTEGER AS candidate_rank, search_term, error_text,
           locations[place].id AS location_id, locations[place].name AS location_name, locations[place].kind AS kind
    FROM ranked
)
SELECT *,
       coalesce(
           error_text IS NULL
           AND candidate_rank = min(candidate_rank) FILTER (kind = 'stop') OVER (PARTITION BY lookup_id),
           false
       ) AS is_top_stop
FROM candidates
