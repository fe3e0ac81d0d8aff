SELECT province, day_key, count(*) AS orders, count(*) FILTER (WHERE latency_ms <= 5000) AS within_target,
  count(*) - count(*) FILTER (WHERE latency_ms <= 5000) AS slow_orders,
  CAST(count(*) FILTER (WHERE latency_ms <= 5000) AS DOUBLE) / count(*) AS within_share
FROM facts GROUP BY province, day_key
