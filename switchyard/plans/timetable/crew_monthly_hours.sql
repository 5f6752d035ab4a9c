WITH monthly AS (
    SELECT *, unnest(range(date_trunc('month', departure_time), arrival_time, INTERVAL 1 MONTH)) AS m
    FROM (SELECT DISTINCT * FROM routes WHERE crew_id IS NOT NULL AND arrival_time > departure_time)
),
edges AS (
    SELECT crew_id, m, greatest(departure_time, m) AS moment, 1 AS step FROM monthly
    UNION ALL SELECT crew_id, m, least(arrival_time, m + INTERVAL 1 MONTH), -1 FROM monthly
),
spans AS (
    SELECT *, sum(step) OVER sweep AS running, epoch(lead(moment) OVER sweep - moment) / 3600 AS span
    FROM edges
    WINDOW sweep AS (PARTITION BY crew_id, m ORDER BY moment, step ROWS UNBOUNDED PRECEDING)
)
SELECT crew_id, m::DATE AS month_start, count(*) // 2 AS total_routes,
       sum(running * span) AS booked_hours, sum(span) FILTER (running > 0) AS duty_hours
FROM spans
GROUP BY ALL
