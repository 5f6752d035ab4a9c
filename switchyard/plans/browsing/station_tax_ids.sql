SELECT station_id, inn, length(inn)::INT AS inn_length, inn_length IN (10, 12) AS allowed
FROM stations
