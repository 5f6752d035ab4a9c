WITH kept (table_name, id, name) AS (
    SELECT 'train_types', * FROM train_types
    UNION ALL SELECT 'positions', * FROM positions
    UNION ALL SELECT 'crews', * FROM crews
),
typed AS (
    SELECT table_name, coalesce(type_name, position_name, crew_name) AS name, min(edit_id) AS edit_id
    FROM ({{ editing/typed_edits }})
    WHERE op = 'insert'
    GROUP BY 1, 2
)
SELECT *, NULL::BIGINT AS edit_id FROM kept
UNION ALL
SELECT table_name, last_id + row_number() OVER (PARTITION BY table_name ORDER BY edit_id),
       name, edit_id
FROM typed ANTI JOIN kept USING (table_name, name)
JOIN ({{ storage/id_high_water }}) USING (table_name)
WHERE length(name) <= 100
