SELECT CAST(strftime(msg_ts, '%Y%m%d') AS BIGINT) AS batch_id, province, hour_key, CAST(count(*) - sum(is_success) AS BIGINT) AS failures FROM facts GROUP BY 1, 2, 3
