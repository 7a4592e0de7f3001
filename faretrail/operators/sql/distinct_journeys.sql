SELECT DISTINCT route_id, journey_id FROM {{period_observations}}
