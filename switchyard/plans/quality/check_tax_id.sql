SELECT 'stations' AS table_name, station_id::VARCHAR AS row_key, inn, length(inn)::INT AS actual_length
FROM stations WHERE actual_length NOT IN (10, 12)
UNION ALL
SELECT 'staff', inn, inn, length(inn)::INT FROM staff WHERE length(inn) <> 12
