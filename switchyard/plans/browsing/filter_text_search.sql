WITH counted AS (
    SELECT table_name, column_name, cell, count(*) AS copies FROM ({{ quality/cells }}) GROUP BY ALL
),
known AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('train_types', 'positions', 'crews', 'stations', 'trains', 'staff',
                         'routes', 'route_data')
),
answers AS (
    SELECT request_id, coalesce(sum(copies), 0)::BIGINT AS matching_rows,
           count(cell) AS matching_values
    FROM search_requests r SEMI JOIN known USING (table_name, column_name)
    LEFT JOIN counted c ON (c.table_name, c.column_name) = (r.table_name, r.column_name)
        AND (search_text = '' OR lower(cell) LIKE '%' || lower(search_text) || '%' ESCAPE '\')
    GROUP BY request_id
)
SELECT request_id, matching_rows, matching_values
FROM search_requests LEFT JOIN answers USING (request_id)
