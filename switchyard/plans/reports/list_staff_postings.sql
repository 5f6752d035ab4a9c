SELECT name AS station_name, position_name, staff.inn, full_name
FROM staff JOIN stations USING (station_id) JOIN positions USING (position_id)
WHERE name IS NOT NULL
