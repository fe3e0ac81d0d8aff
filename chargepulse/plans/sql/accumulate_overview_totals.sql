SELECT coalesce(p.period, n.period) AS period,
  CAST(coalesce(p.orders, 0) + coalesce(n.orders, 0) AS BIGINT) AS orders,
  CAST(round(coalesce(p.amount, 0) + coalesce(n.amount, 0), 2) AS DECIMAL(18,2)) AS amount,
  CAST(coalesce(p.successes, 0) + coalesce(n.successes, 0) AS BIGINT) AS successes,
  CAST(coalesce(p.total_latency_ms, 0) + coalesce(n.total_latency_ms, 0) AS BIGINT) AS total_latency_ms
FROM (SELECT store_key AS period,
        coalesce(CAST(CAST(max(CASE WHEN field = 'count' THEN trim(value) END) AS DECIMAL(38,14)) AS BIGINT), 0) AS orders,
        coalesce(CAST(max(CASE WHEN field = 'money' THEN trim(value) END) AS DECIMAL(38,14)), 0) AS amount,
        coalesce(CAST(CAST(max(CASE WHEN field = 'success' THEN trim(value) END) AS DECIMAL(38,14)) AS BIGINT), 0) AS successes,
        coalesce(CAST(CAST(max(CASE WHEN field = 'cost' THEN trim(value) END) AS DECIMAL(38,14)) AS BIGINT), 0) AS total_latency_ms
      FROM kv_totals WHERE field IS NOT NULL GROUP BY store_key) p
FULL OUTER JOIN (SELECT request_key AS period, count(*) AS orders, sum(fee) AS amount, sum(is_success) AS successes, sum(latency_ms) AS total_latency_ms
      FROM facts GROUP BY request_key) n ON p.period = n.period
