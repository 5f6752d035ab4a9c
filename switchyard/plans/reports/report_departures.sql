SELECT station_name, count(*) AS total_routes, rank() OVER (ORDER BY count(*) DESC) AS count_rank
FROM ({{ reports/list_departures }})
GROUP BY station_name
