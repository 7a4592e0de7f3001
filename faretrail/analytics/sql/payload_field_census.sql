WITH documents AS {{stored_documents}},
objects AS (
    SELECT offer_id, '' AS prefix, document::JSON AS object FROM documents
    UNION ALL
    SELECT offer_id, 'price.', document -> '$.price' FROM documents
    UNION ALL
    SELECT offer_id, 'legs.', unnest(legs) FROM documents
), fields AS (
    SELECT offer_id, prefix, unnest(json_keys(object)) AS name, unnest(json_type(object, '$.*')) AS kind
    FROM objects
    WHERE json_type(object) = 'OBJECT'
)
SELECT prefix || name AS field_path, count(DISTINCT offer_id) AS offer_count,
       count(DISTINCT offer_id) FILTER (kind <> 'NULL') AS filled_count,
       min(scrape_ts) AS first_seen, max(scrape_ts) AS last_seen
FROM fields JOIN offers USING (offer_id)
GROUP BY ALL
