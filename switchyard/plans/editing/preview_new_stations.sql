SELECT edit_id, e.station_id, e.name, e.inn, coalesce(e.address, 'Адрес не указан') AS address,
       if(coalesce(raw.staff_count, '') = '', 0, e.staff_count) AS staff_count
FROM ({{ editing/typed_edits }}) e JOIN form_edits raw USING (edit_id, table_name, op)
WHERE table_name = 'stations' AND op = 'insert'
