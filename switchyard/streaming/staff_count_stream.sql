SELECT station_id, staff_count FROM ({{ staffing/staff_count_delta }})
