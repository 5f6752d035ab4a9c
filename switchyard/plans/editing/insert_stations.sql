WITH candidates AS (
    SELECT edit_id, station_id, name, inn, address, staff_count
    FROM ({{ editing/typed_edits }})
    WHERE table_name = 'stations' AND op = 'insert' AND unreadable = 0 AND length(name) <= 150
      AND (inn IS NULL OR length(inn) IN (10, 12))
),
inserted AS (
    FROM candidates c
    WHERE NOT EXISTS (FROM stations s WHERE s.station_id = c.station_id)
      AND NOT EXISTS (FROM stations s WHERE s.inn = c.inn)
      AND NOT EXISTS (FROM candidates e WHERE e.station_id = c.station_id AND e.edit_id < c.edit_id)
      AND NOT EXISTS (FROM candidates e WHERE e.inn = c.inn AND e.edit_id < c.edit_id)
)
SELECT *, NULL::BIGINT AS edit_id FROM stations
UNION ALL
SELECT coalesce(station_id,
                greatest(0, (SELECT max(station_id) FROM stations), max(station_id) OVER ())
                + row_number() OVER (PARTITION BY station_id ORDER BY edit_id)),
       name, inn, coalesce(address, 'Адрес не указан'), coalesce(staff_count, 0), edit_id
FROM inserted
