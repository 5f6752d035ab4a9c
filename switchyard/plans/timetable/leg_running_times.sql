WITH calls (route_id, part, stop_number, station_id, arrival_time, departure_time) AS (
    SELECT DISTINCT route_id, 0, 0, departure_station_id, NULL, departure_time FROM routes
    UNION ALL
    SELECT route_id, 1, stop_number, station_id, arrival_time, departure_time
    FROM (SELECT DISTINCT * FROM route_data) SEMI JOIN routes USING (route_id)
    WHERE stop_number IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY route_id, stop_number) = 1
    UNION ALL
    SELECT DISTINCT route_id, 2, 0, arrival_station_id, arrival_time, NULL FROM routes
),
steps AS (
    SELECT lag(station_id) OVER run AS from_station_id, station_id AS to_station_id,
           epoch(arrival_time - lag(departure_time) OVER run) AS taken
    FROM calls
    WINDOW run AS (PARTITION BY route_id ORDER BY part, stop_number)
)
SELECT from_station_id, to_station_id, count(*) AS legs,
       min(taken) AS min_seconds, avg(taken) AS mean_seconds, max(taken) AS max_seconds
FROM steps
WHERE taken > 0 AND from_station_id IS NOT NULL AND to_station_id IS NOT NULL
GROUP BY ALL
