-- Each filled-in field that is a column of its edit's table, with the value it is read as.
WITH table_columns (table_name, column_names) AS (VALUES
    ('train_types', ['train_type_id', 'type_name']),
    ('positions', ['position_id', 'position_name']),
    ('crews', ['crew_id', 'crew_name']),
    ('stations', ['station_id', 'name', 'inn', 'address', 'staff_count']),
    ('trains', ['train_id', 'station_id', 'train_type_id', 'name']),
    ('staff', ['inn', 'station_id', 'full_name', 'position_id', 'crew_id']),
    ('routes', ['route_id', 'owner_station_id', 'train_id', 'departure_station_id',
        'arrival_station_id', 'departure_time', 'arrival_time', 'crew_id']),
    ('route_data', ['route_id', 'stop_number', 'station_id', 'arrival_time', 'departure_time'])
),
fields AS (
    SELECT edit_id, column_name, raw_text, trim(raw_text, ' ') AS bare,
           CASE WHEN column_name = 'inn' THEN 12
                WHEN column_name = 'full_name' THEN 200
                WHEN column_name = 'name' AND table_name = 'stations' THEN 150
                WHEN column_name LIKE '%name' THEN 100
                WHEN column_name = 'address' THEN length(raw_text) END AS max_length
    FROM (
        UNPIVOT form_edits ON COLUMNS(* EXCLUDE (edit_id, batch_id, submitted_at, table_name, op))
        INTO NAME column_name VALUE raw_text
    ) JOIN table_columns USING (table_name)
    WHERE raw_text <> '' AND list_contains(column_names, column_name)
)
SELECT edit_id, column_name, raw_text,
       CASE WHEN NOT regexp_full_match(bare, '[+-]?[0-9]+') THEN NULL
            WHEN ends_with(column_name, '_id') THEN try_cast(bare AS BIGINT)
            WHEN column_name IN ('staff_count', 'stop_number') THEN try_cast(bare AS INT)
       END AS int_value,
       CASE WHEN ends_with(column_name, '_time') AND NOT starts_with(bare, '0000')
                AND regexp_full_match(bare,
                    '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?')
            THEN try_cast(bare AS TIMESTAMP) END AS time_value,
       CASE WHEN max_length IS NOT NULL
            THEN left(raw_text, greatest(max_length, length(rtrim(raw_text, ' ')))) END AS text_value,
       int_value IS NOT NULL OR time_value IS NOT NULL OR text_value IS NOT NULL AS readable
FROM fields
