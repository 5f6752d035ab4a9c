WITH people AS (SELECT DISTINCT * FROM staff),
stops AS (SELECT DISTINCT * FROM route_data),
runs AS (SELECT DISTINCT * FROM routes),
counted AS (
    SELECT station_id, name,
           (SELECT count(*) FROM trains WHERE station_id = s.station_id) AS train_rows,
           (SELECT count(*) FROM people WHERE station_id = s.station_id) AS staff_rows,
           (SELECT count(*) FROM stops WHERE station_id = s.station_id) AS stop_rows,
           (SELECT count(*) FROM runs WHERE owner_station_id = s.station_id) AS owned_routes,
           (SELECT count(*) FROM runs WHERE departure_station_id = s.station_id) AS departing_routes,
           (SELECT count(*) FROM runs WHERE arrival_station_id = s.station_id) AS arriving_routes
    FROM stations s
)
SELECT *, train_rows + staff_rows + stop_rows + owned_routes + departing_routes + arriving_routes = 0
          AS deletable
FROM counted
