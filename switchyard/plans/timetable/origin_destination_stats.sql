SELECT departure_station_id, arrival_station_id,
       count(*) AS total_routes, count(DISTINCT train_id) AS total_trains,
       min(taken) AS min_seconds, median(taken) AS median_seconds, max(taken) AS max_seconds
FROM (SELECT DISTINCT *, epoch(arrival_time - departure_time) AS taken FROM routes)
WHERE taken > 0 AND departure_station_id IS NOT NULL AND arrival_station_id IS NOT NULL
GROUP BY ALL
