SELECT station_name, position_name, count(DISTINCT inn) AS total_staff,
       rank() OVER (ORDER BY count(DISTINCT inn) DESC) AS count_rank
FROM ({{ reports/list_staff_postings }})
GROUP BY station_name, position_name
