WITH keyed AS (
    SELECT 'train_types' AS table_name, [train_type_id::VARCHAR] AS key, to_json(t) AS content
    FROM train_types t
    UNION ALL SELECT 'positions', [position_id::VARCHAR], to_json(t) FROM positions t
    UNION ALL SELECT 'crews', [crew_id::VARCHAR], to_json(t) FROM crews t
    UNION ALL SELECT 'stations', [station_id::VARCHAR], to_json(t) FROM stations t
    UNION ALL SELECT 'trains', [train_id::VARCHAR], to_json(t) FROM trains t
    UNION ALL SELECT 'staff', [inn], to_json(t) FROM staff t
    UNION ALL SELECT 'routes', [route_id::VARCHAR], to_json(t) FROM routes t
    UNION ALL SELECT 'route_data', [route_id::VARCHAR, stop_number::VARCHAR], to_json(t)
    FROM route_data t
)
SELECT table_name, if(list_count(key) < len(key), 'null_key', 'duplicate_key') AS problem,
       array_to_string([coalesce(part, '') FOR part IN key], '/') AS row_key,
       count(*) AS row_count, count(DISTINCT content) AS versions
FROM keyed
GROUP BY table_name, key
HAVING row_count > 1 OR problem = 'null_key'
