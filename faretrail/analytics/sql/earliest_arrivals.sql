WITH RECURSIVE timetable AS (
    SELECT origin_id, destination_id, departure, arrival, timezone('Europe/Berlin', departure)::DATE AS travel_date
    FROM journeys JOIN routes USING (route_id)
    WHERE epoch(arrival) - epoch(departure) BETWEEN 1 AND 86400
), trips(hub_id, travel_date, station_id, reached_at) AS (
    SELECT origin_id, travel_date, destination_id, arrival
    FROM timetable
    WHERE origin_id IN (SELECT station_id FROM stations JOIN route_rules ON station_name = origin_name)
      AND hour(timezone('Europe/Berlin', departure)) >= 8
    UNION
    SELECT hub_id, travel_date, destination_id, arrival
    FROM trips JOIN timetable USING (travel_date)
    WHERE origin_id = station_id AND epoch(departure) - epoch(reached_at) >= 300
)
SELECT hub_id, travel_date, station_id, min(reached_at) AS earliest_arrival
FROM trips
WHERE station_id <> hub_id
GROUP BY ALL
