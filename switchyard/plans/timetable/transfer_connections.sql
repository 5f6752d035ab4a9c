SELECT r.route_id, arrival_station_id AS station_id, count(d.route_id) AS connections,
       first(d.route_id ORDER BY d.departure_time, d.route_id) AS next_route_id,
       min(d.departure_time) AS next_departure
FROM (SELECT DISTINCT * FROM routes) r
LEFT JOIN ({{ timetable/departures }}) d
    ON d.station_id = arrival_station_id AND d.route_id <> r.route_id
    AND d.departure_time >= arrival_time + INTERVAL 10 MINUTE
    AND d.departure_time <= arrival_time + INTERVAL 60 MINUTE
WHERE arrival_station_id IS NOT NULL AND arrival_time IS NOT NULL
GROUP BY r.route_id, arrival_station_id
