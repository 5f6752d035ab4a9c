SELECT station_id, nullif(address, 'Адрес не указан') AS address FROM stations
