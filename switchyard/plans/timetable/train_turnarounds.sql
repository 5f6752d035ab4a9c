SELECT route_id, train_id, lag(route_id) OVER duty AS previous_route_id,
       epoch(departure_time - lag(arrival_time) OVER duty) AS wait_seconds,
       departure_station_id = lag(arrival_station_id) OVER duty AS same_station
FROM (SELECT DISTINCT * FROM routes WHERE train_id IS NOT NULL AND arrival_time > departure_time)
WINDOW duty AS (PARTITION BY train_id ORDER BY departure_time, route_id)
