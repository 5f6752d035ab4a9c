SELECT s.name AS station_name, count(t.train_id) AS total_trains,
       rank() OVER (ORDER BY count(t.train_id) DESC) AS count_rank
FROM stations s LEFT JOIN trains t USING (station_id)
WHERE s.name IS NOT NULL
GROUP BY s.name
