SELECT station_id, count(train_id) AS train_rows, count(*) - count(train_id) AS staff_rows
FROM (SELECT station_id, train_id FROM trains UNION ALL SELECT station_id, NULL FROM staff)
WHERE station_id IS NOT NULL
GROUP BY station_id
