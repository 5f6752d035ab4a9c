WITH holidays(month, day, holiday) AS (VALUES
    (1, 1, 'Новый год'), (1, 7, 'Рождество'), (2, 23, 'День защитника Отечества'),
    (3, 8, 'Международный женский день'), (5, 1, 'Праздник Весны и Труда'), (5, 9, 'День Победы'),
    (6, 12, 'День России'), (11, 4, 'День народного единства')
)
SELECT DISTINCT route_id, crew_id, departure_time, holiday
FROM routes JOIN holidays ON month(departure_time) = month AND day(departure_time) = day
