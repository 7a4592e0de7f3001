SELECT seq, search_term,
       CASE WHEN stored.station_id IS NOT NULL THEN 'stored'
            WHEN lookup_id IS NULL THEN 'unanswered'
            WHEN error_text IS NOT NULL THEN 'failed'
            WHEN hit.station_id IS NULL THEN 'not_found'
            WHEN hit.station_name = search_term THEN 'exact'
            ELSE 'alias' END AS outcome,
       coalesce(stored.station_id, hit.station_id) AS station_id,
       coalesce(stored.station_name, CASE WHEN hit.station_id IS NOT NULL THEN hit.station_name END) AS station_name
FROM station_requests
LEFT JOIN {{top_location}} hit USING (search_term)
LEFT JOIN stations stored ON stored.station_name = search_term
