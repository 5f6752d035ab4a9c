SELECT DISTINCT station_id, name AS station_name, route_id, departure_time
FROM routes JOIN stations ON station_id = departure_station_id
WHERE name IS NOT NULL
