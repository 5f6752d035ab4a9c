SELECT station_id, arrival_time::DATE AS arrival_day, count(*) AS total_stops,
       count(*) FILTER (stood > 0) AS timed_stops,
       coalesce(sum(stood) FILTER (stood > 0), 0) AS standing_seconds
FROM (SELECT DISTINCT *, epoch(departure_time - arrival_time) AS stood FROM route_data)
WHERE station_id IS NOT NULL AND arrival_time IS NOT NULL
GROUP BY ALL
