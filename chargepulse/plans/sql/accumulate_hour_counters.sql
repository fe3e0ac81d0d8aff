SELECT coalesce(p.period, n.period) AS period, CAST(coalesce(p.orders, 0) + coalesce(n.orders, 0) AS BIGINT) AS orders
FROM (SELECT store_key AS period, CAST(CAST(trim(any_value(value)) AS DECIMAL(38,14)) AS BIGINT) AS orders FROM kv_totals WHERE field IS NULL GROUP BY store_key) p
FULL OUTER JOIN (SELECT hour_key AS period, count(*) AS orders FROM facts GROUP BY hour_key) n ON p.period = n.period
