SELECT window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS orders, CAST(sum(is_success) AS BIGINT) AS successes,
  CAST(sum(is_success) AS DOUBLE) / count(*) AS success_rate
FROM (SELECT is_success, date_trunc('hour', request_ts) - to_hours(CAST(k AS BIGINT)) AS window_start
      FROM facts, (SELECT unnest([0, 1, 2]) AS k))
GROUP BY window_start
