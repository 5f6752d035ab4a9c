SELECT station_name, count(*) AS total_routes, max(departure_time) AS latest_departure
FROM ({{ reports/list_departures }})
GROUP BY station_name
