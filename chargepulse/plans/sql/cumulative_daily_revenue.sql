SELECT province, day_key, amount,
  CAST(sum(amount) OVER (PARTITION BY province, substr(day_key, 1, 6) ORDER BY day_key) AS DECIMAL(18,2)) AS cumulative_amount,
  CAST(sum(orders) OVER (PARTITION BY province, substr(day_key, 1, 6) ORDER BY day_key) AS BIGINT) AS cumulative_orders
FROM (SELECT province, day_key, count(*) AS orders, CAST(sum(fee) AS DECIMAL(18,2)) AS amount FROM facts GROUP BY province, day_key)
