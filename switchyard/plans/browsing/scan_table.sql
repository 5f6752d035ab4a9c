SELECT * FROM route_data
