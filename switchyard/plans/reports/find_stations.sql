SELECT * FROM stations WHERE lower(name) LIKE '%узл_вая%'
