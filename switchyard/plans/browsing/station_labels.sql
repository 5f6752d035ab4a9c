SELECT station_id, name || ' (№' || station_id || ')' AS label FROM stations
