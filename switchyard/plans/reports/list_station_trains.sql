SELECT station_id, s.name AS station_name, train_id, t.name AS train_name
FROM stations s LEFT JOIN trains t USING (station_id)
WHERE s.name IS NOT NULL
