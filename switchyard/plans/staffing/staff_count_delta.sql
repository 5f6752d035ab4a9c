WITH changes AS (
    SELECT DISTINCT *, op = 'UPDATE' AND old_station_id <> new_station_id AS moved FROM staff_changes
),
tallied AS (
    SELECT station_id, staff_count,
           (SELECT count(*) FROM changes
            WHERE new_station_id = station_id AND (op = 'INSERT' OR moved)) AS added,
           (SELECT count(*) FROM changes
            WHERE old_station_id = station_id AND (op = 'DELETE' OR moved)) AS removed
    FROM stations
)
SELECT station_id, added, removed, staff_count + added - removed AS staff_count FROM tallied
