-- Every distinct departure, from the start of a route or from a stop.
FROM (SELECT departure_station_id AS station_id, route_id, departure_time FROM routes
      UNION SELECT station_id, route_id, departure_time FROM route_data)
WHERE station_id IS NOT NULL AND departure_time IS NOT NULL
