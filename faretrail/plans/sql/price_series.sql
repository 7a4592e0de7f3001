SELECT journey_id,
       row_number() OVER (PARTITION BY journey_id ORDER BY days_in_advance, scrape_ts)::INTEGER AS point_no,
       route_id, count(*) OVER (PARTITION BY journey_id)::INTEGER AS point_count, days_in_advance, scrape_ts, price
FROM {{period_observations}}
