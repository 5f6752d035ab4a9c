SELECT route_id, TIMESTAMP '2025-01-01' + to_hours((route_id - 1) % 876000 + 1) AS departure_time
FROM (SELECT unnest(range(1, 200 * greatest(1, (count(*) + 19) // 20) + 1)) AS route_id FROM stations)
