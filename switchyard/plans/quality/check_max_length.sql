SELECT table_name, column_name, row_key,
       CASE WHEN column_name = 'inn' THEN 12
            WHEN column_name = 'full_name' THEN 200
            WHEN column_name = 'name' AND table_name = 'stations' THEN 150
            WHEN column_name LIKE '%name' THEN 100 END AS max_length,
       length(rtrim(cell, ' '))::INT AS actual_length
FROM ({{ quality/cells }})
WHERE actual_length > max_length
