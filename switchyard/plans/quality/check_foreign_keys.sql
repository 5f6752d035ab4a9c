WITH ids AS (
    SELECT table_name, column_name, row_key,
           if(column_name LIKE '%station_id', 'stations', replace(column_name, '_id', 's'))
               AS parent_table,
           try_cast(cell AS BIGINT) AS missing_id
    FROM ({{ quality/cells }})
    WHERE ends_with(column_name, '_id') AND cell IS NOT NULL
)
SELECT ids.*
FROM ids ANTI JOIN (FROM ids WHERE table_name = parent_table) USING (parent_table, missing_id)
