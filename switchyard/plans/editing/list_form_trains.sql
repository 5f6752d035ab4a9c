SELECT form_id, list_position::INT AS list_position, entry.train_type_id, entry.name
FROM (
    SELECT form_id, unnest(train_list) AS entry, generate_subscripts(train_list, 1) AS list_position
    FROM station_forms
)
