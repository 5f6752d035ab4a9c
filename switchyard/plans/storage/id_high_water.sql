WITH serial (table_name, largest, ids_used) AS (
    SELECT 'train_types', max(train_type_id), count(DISTINCT train_type_id) FROM train_types
    UNION ALL SELECT 'positions', max(position_id), count(DISTINCT position_id) FROM positions
    UNION ALL SELECT 'crews', max(crew_id), count(DISTINCT crew_id) FROM crews
    UNION ALL SELECT 'stations', max(station_id), count(DISTINCT station_id) FROM stations
    UNION ALL SELECT 'trains', max(train_id), count(DISTINCT train_id) FROM trains
    UNION ALL SELECT 'routes', max(route_id), count(DISTINCT route_id) FROM routes
)
SELECT table_name, coalesce(largest, 0) AS last_id, last_id + 1 AS next_id, ids_used FROM serial
