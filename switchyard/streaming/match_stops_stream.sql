SELECT DISTINCT route_id, stop_number, station_id, s.arrival_time, train_id,
       epoch(s.arrival_time - r.departure_time) AS seconds_from_start
FROM route_data s JOIN routes r USING (route_id)
WHERE s.arrival_time BETWEEN r.departure_time AND r.arrival_time
