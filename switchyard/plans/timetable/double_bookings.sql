WITH runs AS (SELECT DISTINCT * FROM routes WHERE arrival_time > departure_time),
bookings AS (
    SELECT 'train' AS resource, train_id AS resource_id, * FROM runs
    UNION ALL SELECT 'crew', crew_id, * FROM runs
)
SELECT resource, a.route_id, resource_id, count(*) AS clashes
FROM bookings a JOIN bookings b USING (resource, resource_id)
WHERE a.route_id <> b.route_id
  AND a.departure_time < b.arrival_time AND b.departure_time < a.arrival_time
GROUP BY ALL
