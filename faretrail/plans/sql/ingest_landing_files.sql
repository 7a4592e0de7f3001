WITH journey_pages AS {{pages_of_lines}}
SELECT * FROM {{sighted_offers}} JOIN {{sighted_journeys}} USING (route_id, departure, arrival)
