WITH fleet AS (
    SELECT s.name AS station_name, type_name, train_id, route_id
    FROM trains JOIN stations s USING (station_id) JOIN train_types USING (train_type_id)
    LEFT JOIN routes USING (train_id)
    WHERE s.name IS NOT NULL
),
levels AS (
    SELECT 'station_type' AS level, * FROM fleet
    UNION ALL SELECT 'station', station_name, '', train_id, route_id FROM fleet
    UNION ALL SELECT 'type', '', type_name, train_id, route_id FROM fleet
    UNION ALL SELECT 'all', '', '', train_id, route_id FROM fleet
)
SELECT level, station_name, type_name, count(DISTINCT train_id) AS total_trains,
       count(*) FILTER (route_id IS NULL) AS idle_trains, count(DISTINCT route_id) AS total_routes
FROM levels
GROUP BY ALL
