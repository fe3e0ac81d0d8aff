SELECT (SELECT count(*) FROM recharge_messages) AS rows, (SELECT count(*) FROM msg) AS messages,
  (SELECT count(*) FROM msg WHERE parsed AND lower(service_name) = 'rechargenotifyreq') AS notices,
  (SELECT count(*) FROM msg WHERE status NOT IN ('valid', 'other_service')) AS rejected,
  count(*) AS orders, CAST(coalesce(sum(is_success), 0) AS BIGINT) AS successes, CAST(count(*) - coalesce(sum(is_success), 0) AS BIGINT) AS failures,
  CAST(coalesce(sum(fee), 0) AS DECIMAL(18,2)) AS amount, CAST(coalesce(sum(latency_ms), 0) AS BIGINT) AS total_latency_ms,
  count(*) FILTER (WHERE latency_ms < 0) AS negative_latency, count(*) FILTER (WHERE province = 'UNKNOWN' AND NOT province_matched) AS unknown_province
FROM facts
