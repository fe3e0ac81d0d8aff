SELECT province, hour_key, CAST(count(*) - sum(is_success) AS BIGINT) AS failures FROM facts GROUP BY province, hour_key
