SELECT * FROM route_data
WHERE route_id NOT IN (
    SELECT route_id FROM ({{ editing/typed_edits }}) SEMI JOIN routes USING (route_id)
    WHERE table_name = 'routes' AND op = 'delete'
)
