SELECT route_id, 'from ' || origin_name || ' to ' || destination_name AS caption,
       count(*) AS offer_count, count(DISTINCT journey_id) AS journey_count,
       min(timezone('UTC', scrape_ts)::DATE) AS first_date, max(timezone('UTC', scrape_ts)::DATE) AS last_date,
       'between ' || first_date || ' and ' || last_date AS period_caption
FROM {{period_observations}} JOIN {{route_labels}} USING (route_id)
GROUP BY route_id, caption
