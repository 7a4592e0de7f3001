WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 4, 1) + 1),
            lambda place: array_to_string(words[place:place + 4], ' '))) AS shingle
        FROM worded WHERE len(words) > 0)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY 1, 2),
links AS (
    SELECT one_id, other_id
    FROM shared JOIN sizes one ON one.doc_id = one_id JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * common >= 85 * (one.n_shingles + other.n_shingles - common)),
reached (doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other_id FROM reached JOIN links ON one_id = reached_id)
SELECT doc_id, n_shingles, min(reached_id) AS component_id, doc_id = min(reached_id) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
