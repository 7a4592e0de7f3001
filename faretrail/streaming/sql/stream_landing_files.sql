-- One load of all lines, numbered in the order in which the three deliveries bring them.
WITH page_lines AS (
    SELECT row_number() OVER (ORDER BY (line_id % 3 + 3) % 3, line_id) AS line_id,
           regexp_replace(line_text, '[\r\n]', ' ', 'g') AS line_text
    FROM main.page_lines
), journey_pages AS {{pages_of_lines}}
SELECT *, (SELECT count(*) FROM {{parsed_page_lines}} WHERE status IN ('corrupt', 'invalid')) AS quarantined_lines
FROM {{sighted_offers}}
