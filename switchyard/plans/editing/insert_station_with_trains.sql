WITH accepted AS (
    FROM ({{ editing/valid_station_forms }}) QUALIFY form_id = min(form_id) OVER (PARTITION BY inn)
),
listed AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM accepted
)
SELECT (SELECT coalesce(max(train_id), 0) FROM trains) + row_number() OVER (ORDER BY form_id, place)
           AS train_id,
       form_id,
       (SELECT coalesce(max(station_id), 0) FROM stations) + dense_rank() OVER (ORDER BY form_id)
           AS station_id,
       left(name, 150) AS station_name, inn, address,
       entry.train_type_id, left(entry.name, 100) AS train_name
FROM listed
