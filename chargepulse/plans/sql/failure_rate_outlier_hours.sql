SELECT province, hour_key, orders, failures, rate AS failure_rate, (rate - m) / sd AS z FROM (
  SELECT *, avg(rate) OVER (PARTITION BY province) AS m, stddev_pop(rate) OVER (PARTITION BY province) AS sd FROM (
    SELECT province, hour_key, count(*) AS orders, CAST(count(*) - sum(is_success) AS BIGINT) AS failures,
      CAST(count(*) - sum(is_success) AS DOUBLE) / count(*) AS rate
    FROM facts GROUP BY province, hour_key HAVING count(*) >= 20))
WHERE sd > 0 AND rate > m + 3 * sd
