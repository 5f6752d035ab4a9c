WITH kept AS (
    SELECT request_id, station_id, name AS station_name
    FROM search_requests JOIN stations ON lower(name) LIKE '%' || lower(search_text) || '%' ESCAPE '\'
    WHERE table_name = 'stations' AND column_name = 'name'
)
SELECT request_id, 'trains' AS report, station_name, '' AS position_name, count(train_id) AS total
FROM kept LEFT JOIN trains USING (station_id)
GROUP BY request_id, station_name
UNION ALL
SELECT request_id, 'staff', station_name, position_name, count(DISTINCT inn)
FROM kept JOIN staff USING (station_id) JOIN positions USING (position_id)
GROUP BY request_id, station_name, position_name
