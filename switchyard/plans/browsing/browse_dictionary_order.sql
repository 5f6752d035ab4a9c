WITH texts(table_name, column_name, row_key, value) AS (
    SELECT 'train_types', 'type_name', train_type_id::VARCHAR, type_name FROM train_types
    UNION ALL SELECT 'positions', 'position_name', position_id::VARCHAR, position_name FROM positions
    UNION ALL SELECT 'crews', 'crew_name', crew_id::VARCHAR, crew_name FROM crews
    UNION ALL SELECT 'stations', 'name', station_id::VARCHAR, name FROM stations
    UNION ALL SELECT 'stations', 'inn', station_id::VARCHAR, inn FROM stations
    UNION ALL SELECT 'stations', 'address', station_id::VARCHAR, address FROM stations
    UNION ALL SELECT 'trains', 'name', train_id::VARCHAR, name FROM trains
    UNION ALL SELECT 'staff', 'inn', inn, inn FROM staff
    UNION ALL SELECT 'staff', 'full_name', inn, full_name FROM staff
)
SELECT *, rank() OVER (
    PARTITION BY table_name, column_name
    ORDER BY replace(lower(value), 'ё', 'е') DESC NULLS FIRST, value DESC
) AS sort_rank
FROM texts
