SELECT * EXCLUDE (staff_count) FROM stations WHERE address <> 'Адрес не указан'
