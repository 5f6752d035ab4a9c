-- For forms that arrive in one micro-batch, or in form order.
SELECT inn, valid_forms, form_id, station_id, count(*) AS total_trains
FROM ({{ editing/insert_station_with_trains }})
JOIN (SELECT inn, count(*) AS valid_forms FROM ({{ editing/valid_station_forms }}) GROUP BY inn)
    USING (inn)
GROUP BY ALL
