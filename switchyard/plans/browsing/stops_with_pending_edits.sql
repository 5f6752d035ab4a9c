SELECT route_data.*
FROM route_data SEMI JOIN (
    FROM ({{ editing/typed_edits }}) WHERE table_name = 'route_data' AND op IN ('update', 'delete')
) USING (route_id, stop_number)
