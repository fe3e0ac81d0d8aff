SELECT hour_key, rank, province, orders, successes FROM (
  SELECT hour_key, CAST(row_number() OVER (PARTITION BY hour_key ORDER BY orders DESC, province) AS INTEGER) AS rank, province, orders, successes
  FROM (SELECT hour_key, province, count(*) AS orders, CAST(sum(is_success) AS BIGINT) AS successes FROM facts GROUP BY hour_key, province))
WHERE rank <= 3
