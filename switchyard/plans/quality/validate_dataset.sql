WITH declared (table_name, rule, column_names) AS (VALUES
    ('train_types', 'primary_key', ['train_type_id']),
    ('train_types', 'not_null', ['type_name']),
    ('train_types', 'max_length', ['type_name']),
    ('train_types', 'unique', ['type_name']),
    ('positions', 'primary_key', ['position_id']),
    ('positions', 'not_null', ['position_name']),
    ('positions', 'max_length', ['position_name']),
    ('positions', 'unique', ['position_name']),
    ('crews', 'primary_key', ['crew_id']),
    ('crews', 'not_null', ['crew_name']),
    ('crews', 'max_length', ['crew_name']),
    ('crews', 'unique', ['crew_name']),
    ('stations', 'primary_key', ['station_id']),
    ('stations', 'not_null', ['name']),
    ('stations', 'max_length', ['name', 'inn']),
    ('stations', 'tax_id', ['inn']),
    ('stations', 'unique', ['inn']),
    ('trains', 'primary_key', ['train_id']),
    ('trains', 'not_null', ['station_id', 'train_type_id', 'name']),
    ('trains', 'max_length', ['name']),
    ('trains', 'foreign_key', ['station_id', 'train_type_id']),
    ('staff', 'primary_key', ['inn']),
    ('staff', 'not_null', ['station_id', 'full_name', 'position_id']),
    ('staff', 'max_length', ['inn', 'full_name']),
    ('staff', 'tax_id', ['inn']),
    ('staff', 'foreign_key', ['station_id', 'position_id', 'crew_id']),
    ('routes', 'primary_key', ['route_id']),
    ('routes', 'not_null', ['owner_station_id', 'train_id', 'departure_station_id',
        'arrival_station_id', 'departure_time', 'arrival_time']),
    ('routes', 'time_order', ['arrival_time']),
    ('routes', 'foreign_key', ['owner_station_id', 'train_id', 'departure_station_id',
        'arrival_station_id', 'crew_id']),
    ('route_data', 'primary_key', ['route_id']),
    ('route_data', 'not_null', ['route_id', 'stop_number', 'station_id']),
    ('route_data', 'time_order', ['departure_time']),
    ('route_data', 'foreign_key', ['route_id', 'station_id'])
),
found AS (
    SELECT table_name, 'primary_key' AS rule, NULL AS column_name, row_count AS bad
    FROM ({{ quality/check_primary_key }})
    UNION ALL SELECT table_name, 'not_null', column_name, 1 FROM ({{ quality/check_not_null }})
    UNION ALL SELECT table_name, 'unique', column_name, 1 FROM ({{ quality/check_unique }})
    UNION ALL SELECT table_name, 'max_length', column_name, 1 FROM ({{ quality/check_max_length }})
    UNION ALL SELECT table_name, 'tax_id', NULL, 1 FROM ({{ quality/check_tax_id }})
    UNION ALL SELECT table_name, 'time_order', NULL, 1 FROM ({{ quality/check_time_order }})
    UNION ALL
    SELECT table_name, 'foreign_key', column_name, 1 FROM ({{ quality/check_foreign_keys }})
),
rules AS (SELECT table_name, rule, unnest(column_names) AS column_name FROM declared)
SELECT r.table_name, r.rule, r.column_name, row_count AS rows_checked,
       coalesce(sum(bad), 0)::BIGINT AS bad_rows, count(bad) = 0 AS passed
FROM rules r JOIN ({{ storage/copy_dataset }}) USING (table_name)
LEFT JOIN found f ON f.table_name = r.table_name AND f.rule = r.rule
    AND coalesce(f.column_name, r.column_name) = r.column_name
GROUP BY ALL
