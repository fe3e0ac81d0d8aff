, waits AS (
  SELECT f.topic, f."partition", f."offset", f.result_code, epoch_ms(min(s.request_ts)) - epoch_ms(min(f.request_ts)) AS wait
  FROM facts f LEFT JOIN facts s ON s.account_no = f.account_no AND s.is_success = 1
    AND s.request_ts > f.request_ts AND s.request_ts <= f.request_ts + INTERVAL 24 HOUR
  WHERE f.is_success = 0 AND f.account_no IS NOT NULL
  GROUP BY f.topic, f."partition", f."offset", f.result_code
)
SELECT result_code, count(*) AS failed_orders, count(wait) AS recovered_orders,
  count(wait) / count(*) AS recovery_rate, avg(wait) AS avg_wait_ms
FROM waits GROUP BY result_code
