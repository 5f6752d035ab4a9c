SELECT table_name, column_name, row_key
FROM ({{ quality/cells }})
WHERE cell IS NULL
  AND column_name NOT IN ('crew_id', 'inn', 'address', 'staff_count')
  AND NOT (table_name = 'route_data' AND column_name LIKE '%time')
