FROM (
    SELECT *, CASE WHEN stop_number IS NULL OR station_id IS NULL THEN 'not_null'
                   WHEN departure_time <= arrival_time THEN 'time_order'
                   WHEN route_id NOT IN (SELECT route_id FROM routes) THEN 'unknown_route'
                   WHEN station_id NOT IN (SELECT station_id FROM stations) THEN 'unknown_station'
              END AS reason
    FROM route_data
)
WHERE reason IS NOT NULL
