SELECT 'train_types' AS table_name, count(*) AS row_count FROM train_types
UNION ALL SELECT 'positions', count(*) FROM positions
UNION ALL SELECT 'crews', count(*) FROM crews
UNION ALL SELECT 'stations', count(*) FROM stations
UNION ALL SELECT 'trains', count(*) FROM trains
UNION ALL SELECT 'staff', count(*) FROM staff
UNION ALL SELECT 'routes', count(*) FROM routes
UNION ALL SELECT 'route_data', count(*) FROM route_data
