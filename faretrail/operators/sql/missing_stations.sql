SELECT * FROM station_requests WHERE search_term NOT IN (SELECT station_name FROM stations)
