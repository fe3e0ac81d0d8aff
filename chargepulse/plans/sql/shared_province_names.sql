SELECT name, list_sort(list(code)) AS codes, count(*) AS code_count FROM dim GROUP BY name HAVING count(*) >= 2
