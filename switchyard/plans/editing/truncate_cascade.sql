SELECT table_name, table_name IN ('crews', 'staff', 'routes', 'route_data') AS emptied,
       row_count AS rows_before, if(emptied, 0, row_count) AS rows_after,
       if(emptied AND last_id IS NOT NULL, 1, last_id + 1) AS next_id
FROM ({{ storage/copy_dataset }}) LEFT JOIN ({{ storage/id_high_water }}) USING (table_name)
