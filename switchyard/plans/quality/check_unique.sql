WITH held (table_name, row_id, column_name, shared_value) AS (
    SELECT 'stations', station_id, 'inn', inn FROM stations
    UNION ALL SELECT 'train_types', train_type_id, 'type_name', type_name FROM train_types
    UNION ALL SELECT 'positions', position_id, 'position_name', position_name FROM positions
    UNION ALL SELECT 'crews', crew_id, 'crew_name', crew_name FROM crews
)
SELECT *, min(row_id) OVER same AS first_id, count(*) OVER same AS sharers
FROM held
WHERE shared_value IS NOT NULL
WINDOW same AS (PARTITION BY table_name, shared_value)
QUALIFY sharers > 1
