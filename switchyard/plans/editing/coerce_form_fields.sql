SELECT * EXCLUDE (text_value) FROM ({{ editing/typed_fields }}) WHERE text_value IS NULL
