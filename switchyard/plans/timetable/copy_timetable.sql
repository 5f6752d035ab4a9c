SELECT (SELECT max(route_id) FROM routes) + row_number() OVER (ORDER BY r.departure_time, r.route_id)
           AS route_id,
       r.route_id AS source_route_id,
       r.departure_time + INTERVAL '4368 hours 30 minutes' AS departure_time,
       r.arrival_time + INTERVAL '4368 hours 30 minutes' AS arrival_time,
       count(s.route_id) AS stops_copied,
       min(s.arrival_time) + INTERVAL '4368 hours 30 minutes' AS first_stop_arrival
FROM (SELECT DISTINCT * FROM routes WHERE arrival_time > departure_time) r
LEFT JOIN (SELECT DISTINCT * FROM route_data) s ON s.route_id = r.route_id
GROUP BY r.route_id, r.departure_time, r.arrival_time
