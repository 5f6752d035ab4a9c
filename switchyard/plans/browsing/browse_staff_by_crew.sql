SELECT *, rank() OVER (ORDER BY crew_id DESC NULLS FIRST) AS sort_rank
FROM staff
WHERE lower(full_name) LIKE '%ов_а%'
