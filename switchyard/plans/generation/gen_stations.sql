SELECT i AS station_id, format('{} вокзал', place) AS name, (1000000000 + i)::VARCHAR AS inn,
       format('г. {}, ул. Железнодорожная, {}', place, i) AS address, 0 AS staff_count
FROM (SELECT name AS place, row_number() OVER (ORDER BY name) AS i
      FROM stations WHERE name IS NOT NULL GROUP BY name)
