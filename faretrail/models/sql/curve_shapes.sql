-- Each journey's mean log fare in its last six weeks, less the mean of the six.
WITH weekly AS (
    SELECT journey_id, lead_week,
           avg(ln(price)) - avg(avg(ln(price))) OVER (PARTITION BY journey_id) AS deviation
    FROM {{observed_fares}}
    WHERE days_in_advance BETWEEN 0 AND 41
    GROUP BY journey_id, lead_week
)
SELECT journey_id, list(deviation ORDER BY lead_week) AS shape FROM weekly GROUP BY journey_id HAVING count(*) = 6
