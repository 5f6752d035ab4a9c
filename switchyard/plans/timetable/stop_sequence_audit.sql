WITH stops AS (SELECT DISTINCT * FROM route_data WHERE stop_number IS NOT NULL),
flagged AS (
    SELECT route_id, stop_number,
           s.arrival_time < r.departure_time OR s.departure_time < r.departure_time
               OR s.arrival_time > r.arrival_time OR s.departure_time > r.arrival_time AS outside,
           EXISTS (FROM stops e WHERE e.route_id = s.route_id AND e.stop_number < s.stop_number
                                  AND e.departure_time > s.arrival_time) AS too_early
    FROM stops s JOIN (SELECT DISTINCT * FROM routes) r USING (route_id)
)
SELECT route_id,
       greatest(max(stop_number), 0) - count(DISTINCT stop_number) FILTER (stop_number > 0)
           AS missing_numbers,
       count(*) FILTER (outside) AS outside_span, count(*) FILTER (too_early) AS out_of_order
FROM flagged
GROUP BY route_id
HAVING missing_numbers + outside_span + out_of_order > 0
