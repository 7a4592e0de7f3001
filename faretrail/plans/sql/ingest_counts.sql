SELECT 'accepted_results' AS figure, count(*) AS row_count FROM {{accepted_results}}
UNION ALL
SELECT 'new_journeys', count(*) FILTER (is_new) FROM {{ingested_journeys}}
UNION ALL
SELECT 'new_offers', count(*) FROM {{insert_offers}}
UNION ALL
SELECT 'failures', count(*) FROM {{reject_log}}
