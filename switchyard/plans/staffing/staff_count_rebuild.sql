SELECT station_id, staff_count AS stored_count, count(DISTINCT staff.inn) AS actual_count,
       staff_count - actual_count AS drift, staff_count IS DISTINCT FROM actual_count AS needs_repair
FROM stations LEFT JOIN staff USING (station_id)
GROUP BY station_id, staff_count
