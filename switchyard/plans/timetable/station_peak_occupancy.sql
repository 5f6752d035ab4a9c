WITH stops AS (
    SELECT DISTINCT * FROM route_data WHERE station_id IS NOT NULL AND departure_time > arrival_time
),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY station_id ORDER BY moment) AS standing
    FROM (SELECT station_id, arrival_time AS moment, 1 AS step FROM stops
          UNION ALL SELECT station_id, departure_time, -1 FROM stops)
)
SELECT station_id, count(*) // 2 AS total_stops, max(standing)::BIGINT AS peak_trains,
       first(moment ORDER BY standing DESC, moment) AS peak_time
FROM levels
GROUP BY station_id
