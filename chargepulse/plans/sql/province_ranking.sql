SELECT CAST(row_number() OVER (ORDER BY orders DESC, province) AS INTEGER) AS rank, province, orders, successes
FROM (SELECT province, count(*) AS orders, CAST(sum(is_success) AS BIGINT) AS successes FROM facts GROUP BY province)
