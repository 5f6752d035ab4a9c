SELECT inn, full_name,
       rank() OVER (ORDER BY replace(lower(full_name), 'ё', 'е') NULLS LAST, full_name) AS sort_rank
FROM staff
