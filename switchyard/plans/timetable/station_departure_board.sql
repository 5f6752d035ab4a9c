SELECT d.station_id,
       row_number() OVER (PARTITION BY d.station_id ORDER BY d.departure_time, route_id)::INT AS place,
       route_id, d.departure_time, trains.name AS train_name, goal.name AS destination
FROM ({{ timetable/departures }}) d
SEMI JOIN stations USING (station_id)
JOIN (SELECT DISTINCT * FROM routes) USING (route_id)
LEFT JOIN trains USING (train_id)
LEFT JOIN stations goal ON goal.station_id = arrival_station_id
WHERE d.departure_time >= TIMESTAMP '2025-04-01 06:00:00'
QUALIFY place <= 10
