SELECT route_id, CASE WHEN to_cents > from_cents THEN 'rise' ELSE 'drop' END AS direction,
       row_number() OVER (
           PARTITION BY route_id, direction ORDER BY abs(to_cents - from_cents) DESC, scrape_ts, journey_id
       )::INTEGER AS jump_rank,
       journey_id, scrape_ts, previous_price, price, to_cents - from_cents AS change_cents
FROM {{fare_moves}}
WHERE to_cents <> from_cents
QUALIFY jump_rank <= 10
