SELECT CAST(row_number() OVER (ORDER BY orders DESC, province) AS INTEGER) AS rank, province, orders, success_rate
FROM (SELECT province, count(*) AS orders, sum(is_success) / count(*) AS success_rate FROM facts GROUP BY province)
ORDER BY orders DESC, province LIMIT 10
