SELECT 'stations' AS table_name, 'all' AS slice, count(*) AS row_count, 0::BIGINT AS null_count,
       coalesce(sum(strlen(concat(station_id, station_name))), 0)::BIGINT AS text_bytes
FROM stations
UNION ALL
SELECT 'routes', 'all', count(*), 0, coalesce(sum(strlen(concat(origin_id, destination_id))), 0)::BIGINT
FROM routes
UNION ALL
SELECT 'journeys', 'all', count(*), count(*) - count(token), coalesce(sum(strlen(token)), 0)::BIGINT
FROM journeys
UNION ALL
SELECT 'offers', strftime(timezone('UTC', scrape_ts), '%Y-%m-%d'), count(*),
       3 * count(*) - count(price) - count(currency) - count(payload),
       sum(strlen(concat(currency, payload)))::BIGINT
FROM offers
GROUP BY 2
