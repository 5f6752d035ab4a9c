SELECT route_id, stop_number,
       round_even(epoch(departure_time - arrival_time) / 60, 0)::BIGINT AS minutes
FROM route_data
