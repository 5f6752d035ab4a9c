SELECT route_id, floor(total / 60)::BIGINT AS hours, (total % 60 + 60) % 60 AS minutes
FROM (SELECT route_id, floor(epoch(arrival_time - departure_time) / 60)::BIGINT AS total FROM routes)
