SELECT crew_id, format('Бригада №{}', crew_id) AS crew_name
FROM (SELECT unnest(range(1, 50 * greatest(1, (count(*) + 19) // 20) + 1)) AS crew_id FROM stations)
