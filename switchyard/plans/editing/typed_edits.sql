-- Each edit of one of the eight tables, with its fields as values.
SELECT edit_id, batch_id, table_name, op,
       max(int_value) FILTER (column_name = 'train_type_id') AS train_type_id,
       max(text_value) FILTER (column_name = 'type_name') AS type_name,
       max(int_value) FILTER (column_name = 'position_id') AS position_id,
       max(text_value) FILTER (column_name = 'position_name') AS position_name,
       max(int_value) FILTER (column_name = 'crew_id') AS crew_id,
       max(text_value) FILTER (column_name = 'crew_name') AS crew_name,
       max(int_value) FILTER (column_name = 'station_id') AS station_id,
       max(text_value) FILTER (column_name = 'name') AS name,
       max(text_value) FILTER (column_name = 'inn') AS inn,
       max(text_value) FILTER (column_name = 'address') AS address,
       max(int_value) FILTER (column_name = 'staff_count')::INT AS staff_count,
       max(int_value) FILTER (column_name = 'train_id') AS train_id,
       max(text_value) FILTER (column_name = 'full_name') AS full_name,
       max(int_value) FILTER (column_name = 'route_id') AS route_id,
       max(int_value) FILTER (column_name = 'owner_station_id') AS owner_station_id,
       max(int_value) FILTER (column_name = 'departure_station_id') AS departure_station_id,
       max(int_value) FILTER (column_name = 'arrival_station_id') AS arrival_station_id,
       max(time_value) FILTER (column_name = 'departure_time') AS departure_time,
       max(time_value) FILTER (column_name = 'arrival_time') AS arrival_time,
       max(int_value) FILTER (column_name = 'stop_number')::INT AS stop_number,
       count(column_name) AS given,
       count(*) FILTER (NOT readable) AS unreadable
FROM (SELECT edit_id, batch_id, table_name, op FROM form_edits)
LEFT JOIN ({{ editing/typed_fields }}) USING (edit_id)
WHERE op IN ('insert', 'update', 'delete')
  AND table_name IN ('train_types', 'positions', 'crews', 'stations', 'trains', 'staff', 'routes',
                     'route_data')
GROUP BY edit_id, batch_id, table_name, op
