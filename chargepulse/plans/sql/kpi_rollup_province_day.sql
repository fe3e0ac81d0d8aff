SELECT CASE grouping(province, day_key) WHEN 0 THEN 'province_day' WHEN 1 THEN 'province' WHEN 2 THEN 'day' ELSE 'total' END AS level,
  province, day_key, count(*) AS orders, CAST(sum(fee) AS DECIMAL(18,2)) AS amount, CAST(sum(is_success) AS BIGINT) AS successes
FROM facts GROUP BY CUBE (province, day_key)
