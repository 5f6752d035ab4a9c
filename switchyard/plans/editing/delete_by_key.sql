WITH requests AS (
    SELECT edit_id, table_name,
           CASE table_name WHEN 'train_types' THEN train_type_id::VARCHAR
                           WHEN 'positions' THEN position_id::VARCHAR
                           WHEN 'crews' THEN crew_id::VARCHAR
                           WHEN 'stations' THEN station_id::VARCHAR
                           WHEN 'trains' THEN train_id::VARCHAR
                           WHEN 'staff' THEN inn
                           WHEN 'routes' THEN route_id::VARCHAR
                           ELSE route_id || '/' || stop_number END AS row_key
    FROM ({{ editing/typed_edits }})
    WHERE op = 'delete'
),
present AS (SELECT DISTINCT table_name, row_key, true AS found FROM ({{ quality/cells }})),
parents (needed) AS (
    SELECT ['stations' || station_id, 'train_types' || train_type_id] FROM trains
    UNION ALL
    SELECT ['stations' || station_id, 'positions' || position_id, 'crews' || crew_id]
    FROM (SELECT DISTINCT * FROM staff)
    UNION ALL
    SELECT ['stations' || owner_station_id, 'stations' || departure_station_id,
            'stations' || arrival_station_id, 'trains' || train_id, 'crews' || crew_id]
    FROM (SELECT DISTINCT * FROM routes)
    UNION ALL
    SELECT ['stations' || station_id] FROM (SELECT DISTINCT * FROM route_data)
),
uses AS (
    SELECT parent, count(*) AS children
    FROM (SELECT unnest(list_distinct(needed)) AS parent FROM parents)
    GROUP BY parent
)
SELECT edit_id, table_name,
       CASE WHEN row_key IS NULL THEN 'bad_key' WHEN found IS NULL THEN 'not_found'
            WHEN children > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       if(outcome = 'refused', children, 0) AS blockers
FROM requests LEFT JOIN present USING (table_name, row_key)
LEFT JOIN uses ON parent = table_name || row_key
