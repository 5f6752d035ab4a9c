WITH turning_points AS (
    FROM (SELECT DISTINCT * FROM staff_changes WHERE op IN ('INSERT', 'UPDATE', 'DELETE'))
    WINDOW life AS (PARTITION BY inn ORDER BY changed_at, change_id)
    QUALIFY op = 'DELETE' OR lag(op, 1, 'DELETE') OVER life = 'DELETE'
        OR lag(new_station_id) OVER life IS DISTINCT FROM new_station_id
        OR lag(new_position_id) OVER life IS DISTINCT FROM new_position_id
        OR lag(new_crew_id) OVER life IS DISTINCT FROM new_crew_id
)
SELECT change_id, inn, new_station_id AS station_id, new_position_id AS position_id,
       new_crew_id AS crew_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY inn ORDER BY changed_at, change_id) AS valid_to
FROM turning_points
QUALIFY op <> 'DELETE'
