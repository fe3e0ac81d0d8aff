SELECT day_key, arg_max(minute_key, n * 1000000000000 - CAST(substr(minute_key, 9, 4) AS BIGINT)) AS peak_minute, max(n) AS peak_orders, sum(n) AS day_orders
FROM (SELECT substr(minute_key, 1, 8) AS day_key, minute_key, count(*) AS n FROM facts GROUP BY minute_key)
GROUP BY day_key
