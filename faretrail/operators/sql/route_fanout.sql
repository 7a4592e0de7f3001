SELECT rule_no, origin.station_id AS origin_id, destination.station_id AS destination_id
FROM route_rules
JOIN stations origin ON origin.station_name = origin_name
JOIN stations destination ON destination.station_id <> origin.station_id
WHERE destination_name IS NULL AND NOT list_contains(excluded_names, destination.station_name)
