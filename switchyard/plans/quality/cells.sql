-- Every value of every table as text, with the key of its row.
SELECT 'train_types' AS table_name, *
FROM (SELECT coalesce(train_type_id::VARCHAR, '') AS row_key,
             COLUMNS(*)::VARCHAR FROM train_types)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'positions' AS table_name, *
FROM (SELECT coalesce(position_id::VARCHAR, '') AS row_key,
             COLUMNS(*)::VARCHAR FROM positions)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'crews' AS table_name, *
FROM (SELECT coalesce(crew_id::VARCHAR, '') AS row_key,
             COLUMNS(*)::VARCHAR FROM crews)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'stations' AS table_name, *
FROM (SELECT coalesce(station_id::VARCHAR, '') AS row_key,
             COLUMNS(*)::VARCHAR FROM stations)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'trains' AS table_name, *
FROM (SELECT coalesce(train_id::VARCHAR, '') AS row_key,
             COLUMNS(*)::VARCHAR FROM trains)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'staff' AS table_name, *
FROM (SELECT coalesce(inn::VARCHAR, '') AS row_key,
             COLUMNS(*)::VARCHAR FROM staff)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'routes' AS table_name, *
FROM (SELECT coalesce(route_id::VARCHAR, '') AS row_key,
             COLUMNS(*)::VARCHAR FROM routes)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'route_data' AS table_name, *
FROM (SELECT route_id || '/' || coalesce(stop_number::VARCHAR, '') AS row_key,
             COLUMNS(*)::VARCHAR FROM route_data)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
