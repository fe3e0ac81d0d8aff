SELECT CAST(strftime(msg_ts, '%Y%m%d') AS BIGINT) AS batch_id, hour_key, count(*) AS orders, CAST(sum(fee) AS DECIMAL(18,2)) AS amount FROM facts GROUP BY 1, 2
