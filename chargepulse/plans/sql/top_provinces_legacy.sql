SELECT CAST(row_number() OVER (ORDER BY orders DESC, label) AS INTEGER) AS rank, label, orders, CAST(floor(successes / orders) AS INTEGER) AS success_rate
FROM (SELECT CASE WHEN province_matched THEN 'Some(' || province || ')' ELSE 'None' END AS label, count(*) AS orders, sum(is_success) AS successes FROM facts GROUP BY 1)
ORDER BY orders DESC, label LIMIT 10
