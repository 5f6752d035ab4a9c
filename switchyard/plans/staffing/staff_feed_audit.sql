WITH followed AS (
    SELECT *, json_array(old_station_id, old_full_name, old_position_id, old_crew_id) AS old_values,
           lag(change_id) OVER life AS previous_change_id, lag(op) OVER life AS previous_op,
           lag(json_array(new_station_id, new_full_name, new_position_id, new_crew_id)) OVER life
               AS previous_values
    FROM (SELECT DISTINCT * FROM staff_changes WHERE op IN ('INSERT', 'UPDATE', 'DELETE'))
    WINDOW life AS (PARTITION BY inn ORDER BY changed_at, change_id)
),
at_start AS (
    SELECT inn, list(json_array(station_id, full_name, position_id, crew_id)) AS versions
    FROM staff GROUP BY inn
),
stated AS (
    SELECT *, CASE WHEN previous_op IS NULL THEN coalesce(versions, [])
                   WHEN previous_op = 'DELETE' THEN [] ELSE [previous_values] END AS state
    FROM followed LEFT JOIN at_start USING (inn)
)
SELECT change_id, inn, previous_change_id,
       CASE WHEN op = 'INSERT' AND len(state) > 0 THEN 'already_present'
            WHEN op <> 'INSERT' AND len(state) = 0 THEN 'not_present'
            WHEN op <> 'INSERT' AND NOT list_contains(state, old_values) THEN 'old_values_differ'
       END AS problem
FROM stated
WHERE problem IS NOT NULL
