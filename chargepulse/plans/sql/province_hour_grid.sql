SELECT p.province, strftime(h.ts, '%Y%m%d%H') AS hour_key,
  coalesce(c.orders, 0) AS orders, coalesce(c.failures, 0) AS failures
FROM (SELECT DISTINCT name AS province FROM dim UNION SELECT 'UNKNOWN') p
CROSS JOIN (SELECT unnest(range(strptime(min(hour_key), '%Y%m%d%H'), strptime(max(hour_key), '%Y%m%d%H') + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS ts FROM facts) h
LEFT JOIN (SELECT province, hour_key, count(*) AS orders, CAST(count(*) - sum(is_success) AS BIGINT) AS failures FROM facts GROUP BY province, hour_key) c
  ON c.province = p.province AND c.hour_key = strftime(h.ts, '%Y%m%d%H')
