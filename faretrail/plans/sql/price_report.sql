SELECT * EXCLUDE (period_caption, price_range)
FROM {{offer_coverage}} JOIN {{price_summary}} USING (route_id, offer_count, journey_count)
