WITH compared AS (
    SELECT *, price > first_value(price) OVER (PARTITION BY journey_id ORDER BY scrape_ts) AS is_higher
    FROM {{observed_fares}}
), watches AS (
    SELECT route_id, bool_or(is_higher) AS rose,
           epoch(coalesce(min(scrape_ts) FILTER (is_higher), max(scrape_ts))) - epoch(min(scrape_ts)) AS seconds
    FROM compared
    GROUP BY route_id, journey_id
), lengths AS (
    SELECT route_id, floor(seconds / 86400)::INTEGER AS elapsed_days,
           sum(count(*)) OVER (PARTITION BY route_id ORDER BY elapsed_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (rose) AS rises, count(*) FILTER (NOT rose) AS censored
    FROM watches
    GROUP BY route_id, elapsed_days
)
SELECT *, product(1 - rises / at_risk) OVER (PARTITION BY route_id ORDER BY elapsed_days) AS survival FROM lengths
