WITH changes AS (
    SELECT DISTINCT *, date_trunc('month', changed_at)::DATE AS month,
           op = 'UPDATE' AND old_station_id <> new_station_id AS moved
    FROM staff_changes
),
arrivals AS (
    SELECT new_station_id AS station_id, month,
           count(*) FILTER (op = 'INSERT') AS joined, count(*) FILTER (moved) AS came
    FROM changes GROUP BY ALL
),
leavings AS (
    SELECT old_station_id AS station_id, month,
           count(*) FILTER (op = 'DELETE') AS quit, count(*) FILTER (moved) AS went
    FROM changes GROUP BY ALL
),
grid AS (
    SELECT station_id, staff_count, unnest((SELECT list(DISTINCT month) FROM changes)) AS month
    FROM stations
)
SELECT station_id, month AS month_start,
       coalesce(joined, 0) AS hired, coalesce(quit, 0) AS dismissed,
       coalesce(came, 0) AS moved_in, coalesce(went, 0) AS moved_out,
       (staff_count + sum(hired + moved_in - dismissed - moved_out)
           OVER (PARTITION BY station_id ORDER BY month))::BIGINT AS closing_count
FROM grid LEFT JOIN arrivals USING (station_id, month) LEFT JOIN leavings USING (station_id, month)
