WITH monthly AS (
    SELECT date_trunc('month', departure_time)::DATE AS month_start, station_name,
           count(*) AS total_routes
    FROM ({{ reports/list_departures }})
    WHERE departure_time IS NOT NULL
    GROUP BY ALL
)
SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY total_routes DESC, station_name)::INT
           AS place,
       station_name, total_routes,
       total_routes / sum(total_routes) OVER (PARTITION BY month_start) AS share
FROM monthly
QUALIFY place <= 10
