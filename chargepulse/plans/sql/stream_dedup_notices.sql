SELECT hour_key, count(*) AS orders, CAST(coalesce(sum(fee) FILTER (WHERE is_success = 1), 0) AS DECIMAL(18,2)) AS amount,
  CAST(sum(is_success) AS BIGINT) AS successes, CAST(sum(copies) - count(*) AS BIGINT) AS retries_dropped
FROM (SELECT hour_key, request_id, count(*) AS copies,
        arg_min(is_success, (msg_ts, topic, "partition", "offset")) AS is_success,
        arg_min(fee, (msg_ts, topic, "partition", "offset")) AS fee
      FROM facts GROUP BY hour_key, request_id)
GROUP BY hour_key
