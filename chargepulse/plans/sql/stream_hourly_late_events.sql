SELECT date_trunc('hour', request_ts) AS window_start, date_trunc('hour', request_ts) + INTERVAL 1 HOUR AS window_end,
  count(*) AS orders, CAST(sum(fee) AS DECIMAL(18,2)) AS amount, CAST(sum(is_success) AS BIGINT) AS successes
FROM facts GROUP BY 1, 2
