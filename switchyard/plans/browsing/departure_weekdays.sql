SELECT route_id, departure_time,
       ['пн', 'вт', 'ср', 'чт', 'пт', 'сб', 'вс'][isodow(departure_time)] AS weekday
FROM routes
