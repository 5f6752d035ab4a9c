WITH deciding AS (
    FROM staff_changes
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY inn ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT DISTINCT staff.*, NULL::BIGINT AS change_id FROM staff ANTI JOIN deciding USING (inn)
UNION ALL
SELECT inn, new_station_id, new_full_name, new_position_id, new_crew_id, change_id
FROM deciding WHERE op <> 'DELETE'
