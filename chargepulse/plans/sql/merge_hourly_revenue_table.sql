SELECT hour_key, count(*) AS orders, CAST(sum(fee) AS DECIMAL(18,2)) AS amount, max(CAST(strftime(msg_ts, '%Y%m%d') AS BIGINT)) AS last_batch_id FROM facts GROUP BY hour_key
