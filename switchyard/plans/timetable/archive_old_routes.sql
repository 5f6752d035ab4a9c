WITH runs AS (SELECT DISTINCT route_id, arrival_time AS arrived FROM routes),
everything AS (
    SELECT arrived, true AS is_route FROM runs
    UNION ALL
    SELECT arrived, false FROM (SELECT DISTINCT * FROM route_data) LEFT JOIN runs USING (route_id)
)
SELECT if(arrived < TIMESTAMP '2025-04-01', 'archive', 'live') AS store,
       coalesce(strftime(arrived, '%Y-%m'), 'unknown') AS arrival_month,
       count(*) FILTER (is_route) AS route_rows, count(*) FILTER (NOT is_route) AS stop_rows
FROM everything
GROUP BY ALL
