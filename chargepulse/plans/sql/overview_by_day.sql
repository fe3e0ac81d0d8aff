SELECT day_key AS period, count(*) AS orders, CAST(sum(fee) AS DECIMAL(18,2)) AS amount, CAST(sum(is_success) AS BIGINT) AS successes, CAST(sum(latency_ms) AS BIGINT) AS total_latency_ms
FROM facts GROUP BY day_key
