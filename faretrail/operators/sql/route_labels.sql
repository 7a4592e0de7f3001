SELECT route_id, origin.station_name AS origin_name, destination.station_name AS destination_name
FROM routes
JOIN stations origin ON origin.station_id = origin_id
JOIN stations destination ON destination.station_id = destination_id
