SELECT *, rank() OVER (PARTITION BY report ORDER BY total) AS count_rank
FROM (
    SELECT 'trains' AS report, station_name, '' AS position_name, total_trains AS total
    FROM ({{ reports/report_trains_per_station }})
    UNION ALL
    SELECT 'staff', station_name, position_name, total_staff
    FROM ({{ reports/report_staff_by_position }})
    UNION ALL
    SELECT 'departures', station_name, '', total_routes FROM ({{ reports/report_departures }})
)
WHERE lower(station_name) LIKE '%л_р%'
