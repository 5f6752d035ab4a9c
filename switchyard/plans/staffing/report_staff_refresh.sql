WITH changes AS (SELECT DISTINCT * FROM staff_changes),
entries (station_id, position_id, held, step) AS (
    SELECT station_id, position_id, count(DISTINCT inn), 0 FROM staff GROUP BY 1, 2
    UNION ALL
    SELECT old_station_id, old_position_id, 0, -1 FROM changes WHERE op IN ('DELETE', 'UPDATE')
    UNION ALL
    SELECT new_station_id, new_position_id, 0, 1 FROM changes WHERE op IN ('INSERT', 'UPDATE')
)
SELECT station_id, position_id,
       sum(held)::BIGINT AS count_before, sum(held + step)::BIGINT AS count_after
FROM entries
WHERE station_id IS NOT NULL AND position_id IS NOT NULL
GROUP BY ALL
HAVING count_before <> 0 OR count_after <> 0
