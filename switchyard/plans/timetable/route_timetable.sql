WITH stop_lists AS (
    SELECT route_id,
           list(struct_pack(stop_number, station_id, station_name := name, arrival_time, departure_time)
                ORDER BY stop_number, arrival_time, departure_time, station_id) AS stops
    FROM (SELECT DISTINCT * FROM route_data) LEFT JOIN stations USING (station_id)
    GROUP BY route_id
)
SELECT route_id, trains.name AS train_name, type_name, crew_name, o.name AS owner_station,
       d.name AS departure_station, a.name AS arrival_station, departure_time, arrival_time,
       coalesce(stops, []) AS stops
FROM (SELECT DISTINCT * FROM routes)
LEFT JOIN trains USING (train_id)
LEFT JOIN train_types USING (train_type_id)
LEFT JOIN crews USING (crew_id)
LEFT JOIN stations o ON o.station_id = owner_station_id
LEFT JOIN stations d ON d.station_id = departure_station_id
LEFT JOIN stations a ON a.station_id = arrival_station_id
LEFT JOIN stop_lists USING (route_id)
