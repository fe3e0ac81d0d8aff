SELECT province, hour_key, count(*) AS orders, CAST(sum(latency_ms) AS DOUBLE) / count(*) AS avg_latency_ms FROM facts GROUP BY province, hour_key
