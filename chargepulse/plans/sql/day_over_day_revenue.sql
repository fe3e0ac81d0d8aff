SELECT d.day_key, d.orders, d.amount, p.amount AS prev_amount,
  CASE WHEN p.amount IS NOT NULL AND p.amount <> 0 THEN CAST(d.amount - p.amount AS DOUBLE) / CAST(p.amount AS DOUBLE) END AS change
FROM (SELECT day_key, count(*) AS orders, CAST(sum(fee) AS DECIMAL(18,2)) AS amount FROM facts GROUP BY day_key) d
LEFT JOIN (SELECT day_key, CAST(sum(fee) AS DECIMAL(18,2)) AS amount FROM facts GROUP BY day_key) p
  ON strptime(p.day_key, '%Y%m%d') = strptime(d.day_key, '%Y%m%d') - INTERVAL 1 DAY
