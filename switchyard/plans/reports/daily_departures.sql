WITH days AS (
    SELECT unnest(generate_series(min(departure_time)::DATE, max(departure_time)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM routes
)
SELECT row_number() OVER (ORDER BY day) AS day_number, day, count(DISTINCT route_id) AS total_routes
FROM days LEFT JOIN routes ON departure_time::DATE = day
GROUP BY day
