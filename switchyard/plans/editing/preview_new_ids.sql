WITH inserts AS (
    SELECT edit_id, table_name, last_id,
           CASE table_name WHEN 'train_types' THEN train_type_id WHEN 'positions' THEN position_id
                           WHEN 'crews' THEN crew_id WHEN 'stations' THEN station_id
                           WHEN 'trains' THEN train_id ELSE route_id END AS typed_id
    FROM ({{ editing/typed_edits }}) JOIN ({{ storage/id_high_water }}) USING (table_name)
    WHERE op = 'insert' AND unreadable = 0
)
SELECT edit_id, table_name,
       coalesce(typed_id, greatest(0, last_id, max(typed_id) OVER (PARTITION BY table_name))
           + row_number() OVER (PARTITION BY table_name, typed_id ORDER BY edit_id)) AS new_id
FROM inserts
