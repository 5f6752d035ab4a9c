WITH train_types_judged AS (
    SELECT *, CASE WHEN invalid THEN 'invalid'
                   WHEN train_type_id > min(train_type_id) OVER (PARTITION BY invalid, type_name)
                       THEN 'conflicts'
                   ELSE 'loaded' END AS outcome
    FROM (SELECT *, count(*) AS n, type_name IS NULL OR length(rtrim(type_name, ' ')) > 100
                 AS invalid
          FROM train_types GROUP BY ALL)
),
good_train_types AS (SELECT train_type_id FROM train_types_judged WHERE outcome = 'loaded'),
positions_judged AS (
    SELECT *, CASE WHEN invalid THEN 'invalid'
                   WHEN position_id > min(position_id) OVER (PARTITION BY invalid, position_name)
                       THEN 'conflicts'
                   ELSE 'loaded' END AS outcome
    FROM (SELECT *, count(*) AS n, position_name IS NULL OR length(rtrim(position_name, ' ')) > 100
                 AS invalid
          FROM positions GROUP BY ALL)
),
good_positions AS (SELECT position_id FROM positions_judged WHERE outcome = 'loaded'),
crews_judged AS (
    SELECT *, CASE WHEN invalid THEN 'invalid'
                   WHEN crew_id > min(crew_id) OVER (PARTITION BY invalid, crew_name)
                       THEN 'conflicts'
                   ELSE 'loaded' END AS outcome
    FROM (SELECT *, count(*) AS n, crew_name IS NULL OR length(rtrim(crew_name, ' ')) > 100
                 AS invalid
          FROM crews GROUP BY ALL)
),
good_crews AS (SELECT crew_id FROM crews_judged WHERE outcome = 'loaded'),
stations_judged AS (
    SELECT *, CASE WHEN invalid THEN 'invalid'
                   WHEN inn IS NOT NULL
                       AND station_id > min(station_id) OVER (PARTITION BY invalid, inn)
                       THEN 'conflicts'
                   ELSE 'loaded' END AS outcome
    FROM (SELECT *, count(*) AS n, name IS NULL OR length(rtrim(name, ' ')) > 150
                 OR coalesce(length(inn), 10) NOT IN (10, 12) AS invalid
          FROM stations GROUP BY ALL)
),
good_stations AS (SELECT station_id FROM stations_judged WHERE outcome = 'loaded'),
trains_judged AS (
    SELECT *, CASE WHEN station_id IS NULL OR train_type_id IS NULL OR name IS NULL
                       OR length(rtrim(name, ' ')) > 100 THEN 'invalid'
                   WHEN station_id NOT IN (FROM good_stations)
                       OR train_type_id NOT IN (FROM good_train_types) THEN 'orphans'
                   ELSE 'loaded' END AS outcome
    FROM (SELECT *, count(*) AS n FROM trains GROUP BY ALL)
),
staff_screened AS (
    SELECT *, CASE WHEN inn IS NULL OR station_id IS NULL OR full_name IS NULL OR position_id IS NULL
                       OR length(inn) <> 12 OR length(rtrim(full_name, ' ')) > 200 THEN 'invalid'
                   WHEN station_id NOT IN (FROM good_stations)
                       OR position_id NOT IN (FROM good_positions)
                       OR crew_id IS NOT NULL AND crew_id NOT IN (FROM good_crews) THEN 'orphans'
              END AS fault
    FROM (SELECT *, count(*) AS n FROM staff GROUP BY ALL)
),
routes_judged AS (
    SELECT *, CASE WHEN owner_station_id IS NULL OR train_id IS NULL OR departure_station_id IS NULL
                       OR arrival_station_id IS NULL
                       OR (arrival_time > departure_time) IS NOT TRUE THEN 'invalid'
                   WHEN owner_station_id NOT IN (FROM good_stations)
                       OR departure_station_id NOT IN (FROM good_stations)
                       OR arrival_station_id NOT IN (FROM good_stations)
                       OR train_id NOT IN (SELECT train_id FROM trains_judged WHERE outcome = 'loaded')
                       OR crew_id IS NOT NULL AND crew_id NOT IN (FROM good_crews) THEN 'orphans'
                   ELSE 'loaded' END AS outcome
    FROM (SELECT *, count(*) AS n FROM routes GROUP BY ALL)
),
stops_screened AS (
    SELECT *, CASE WHEN stop_number IS NULL OR station_id IS NULL OR departure_time <= arrival_time
                       THEN 'invalid'
                   WHEN station_id NOT IN (FROM good_stations)
                       OR route_id NOT IN (SELECT route_id FROM routes_judged WHERE outcome = 'loaded')
                       THEN 'orphans' END AS fault
    FROM (SELECT *, count(*) AS n FROM route_data GROUP BY ALL)
),
judged (table_name, n, outcome) AS (
    SELECT 'train_types', n, outcome FROM train_types_judged
    UNION ALL SELECT 'positions', n, outcome FROM positions_judged
    UNION ALL SELECT 'crews', n, outcome FROM crews_judged
    UNION ALL SELECT 'stations', n, outcome FROM stations_judged
    UNION ALL SELECT 'trains', n, outcome FROM trains_judged
    UNION ALL SELECT 'routes', n, outcome FROM routes_judged
    UNION ALL
    SELECT 'staff', n,
           coalesce(fault, if(count(*) OVER (PARTITION BY fault, inn) > 1, 'conflicts', 'loaded'))
    FROM staff_screened
    UNION ALL
    SELECT 'route_data', n, coalesce(fault,
           if(count(*) OVER (PARTITION BY fault, route_id, stop_number) > 1, 'conflicts', 'loaded'))
    FROM stops_screened
)
SELECT table_name, row_count AS rows_read, coalesce(sum(n - 1), 0)::BIGINT AS copies,
       count(*) FILTER (outcome = 'invalid') AS invalid,
       count(*) FILTER (outcome = 'orphans') AS orphans,
       count(*) FILTER (outcome = 'conflicts') AS conflicts,
       count(*) FILTER (outcome = 'loaded') AS loaded
FROM ({{ storage/copy_dataset }}) LEFT JOIN judged USING (table_name)
GROUP BY ALL
