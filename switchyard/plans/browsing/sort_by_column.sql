SELECT *, row_number() OVER (ORDER BY departure_time NULLS LAST, route_id) AS row_position
FROM (SELECT DISTINCT * FROM routes)
