SELECT 'routes' AS table_name, route_id, NULL::INT AS stop_number, arrival_time, departure_time
FROM routes WHERE arrival_time <= departure_time
UNION ALL
SELECT 'route_data', route_id, stop_number, arrival_time, departure_time
FROM route_data WHERE departure_time <= arrival_time
