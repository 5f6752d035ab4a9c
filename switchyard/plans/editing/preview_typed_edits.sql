SELECT * EXCLUDE (batch_id, given) FROM ({{ editing/typed_edits }})
