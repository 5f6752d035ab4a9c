SELECT stations.name AS station_name, count(*) AS total_trains
FROM trains JOIN stations USING (station_id)
GROUP BY ALL
HAVING total_trains >= 2
