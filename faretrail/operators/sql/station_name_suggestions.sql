-- Every term against every name. One edit at most leaves a common head and tail that cover the shorter text.
WITH terms AS (
    SELECT DISTINCT search_term, trim(regexp_replace(lower(search_term), ' +', ' ', 'g'), ' ') AS term
    FROM {{missing_stations}}
), names AS (
    SELECT *, trim(regexp_replace(lower(station_name), ' +', ' ', 'g'), ' ') AS name FROM stations
), near AS MATERIALIZED (
    SELECT * FROM terms JOIN names ON abs(length(term) - length(name)) <= 1
    WHERE levenshtein(term, name) <= 4
), matches AS (
    SELECT search_term, station_id, station_name, (term <> name)::INTEGER AS distance
    FROM near
    WHERE list_bool_or([
        left(term, place) = left(name, place)
        AND substr(term, place + 1 + (length(term) >= length(name))::INTEGER)
          = substr(name, place + 1 + (length(name) >= length(term))::INTEGER)
        FOR place IN generate_series(0, length(term))
    ])
)
SELECT search_term, count(station_id) AS match_count,
       first(station_id ORDER BY distance, station_id) AS station_id,
       first(station_name ORDER BY distance, station_id) AS station_name,
       min(distance) AS distance
FROM terms LEFT JOIN matches USING (search_term)
GROUP BY search_term
