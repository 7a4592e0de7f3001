WITH RECURSIVE used AS (
    SELECT origin_id, destination_id FROM routes SEMI JOIN {{route_labels}} USING (route_id)
), links AS (
    SELECT origin_id AS source, destination_id AS target FROM used
    UNION
    SELECT destination_id, origin_id FROM used
), reach(station_id, start_id) AS (
    SELECT station_id, station_id FROM stations
    UNION
    SELECT target, start_id FROM reach JOIN links ON source = station_id WHERE start_id < target
), networks AS (
    SELECT station_id, min(start_id) AS network_id FROM reach GROUP BY station_id
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size,
       (SELECT count(*) FROM used WHERE origin_id = station_id) AS out_routes,
       (SELECT count(*) FROM used WHERE destination_id = station_id) AS in_routes
FROM networks
