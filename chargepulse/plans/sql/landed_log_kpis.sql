-- source: log_source
SELECT hour_key, count(*) AS orders, CAST(sum(fee) AS DECIMAL(18,2)) AS amount, CAST(sum(is_success) AS BIGINT) AS successes,
  CAST(count(*) - sum(is_success) AS BIGINT) AS failures
FROM facts GROUP BY hour_key
