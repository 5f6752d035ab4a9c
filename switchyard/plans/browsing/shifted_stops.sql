SELECT * REPLACE (arrival_time + INTERVAL 150 MINUTE AS arrival_time,
                  departure_time + INTERVAL 150 MINUTE AS departure_time)
FROM route_data
