SELECT coalesce(departure_time::DATE::VARCHAR, 'unknown') AS departure_day,
       count(DISTINCT route_id) AS total_routes,
       min(departure_time) AS first_departure, max(departure_time) AS last_departure
FROM routes
GROUP BY ALL
