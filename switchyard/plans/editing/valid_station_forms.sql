-- The station forms that would be accepted if no other form had the same tax number.
SELECT * FROM (
    SELECT *, [t FOR t IN train_list IF t.train_type_id <> 0 AND t.name <> ''] AS entries
    FROM station_forms
) f
WHERE name <> '' AND length(rtrim(name, ' ')) <= 150 AND len(entries) > 0
  AND length(inn) IN (10, 12) AND NOT EXISTS (FROM stations s WHERE s.inn = f.inn)
  AND NOT EXISTS (
      FROM (SELECT unnest(f.entries) AS t)
      WHERE length(rtrim(t.name, ' ')) > 100
         OR t.train_type_id NOT IN (SELECT train_type_id FROM train_types)
  )
