SELECT hour_key, count(*) AS orders, count(*) FILTER (WHERE epoch_ms(msg_ts) - epoch_ms(request_ts) > 3600000) AS late_orders,
  max(epoch_ms(msg_ts) - epoch_ms(request_ts)) AS max_delay_ms
FROM facts GROUP BY hour_key
