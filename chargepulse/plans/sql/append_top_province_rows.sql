SELECT batch_id, rank, province, orders, success_rate FROM (
  SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY orders DESC, province) AS INTEGER) AS rank, province, orders, successes / orders AS success_rate
  FROM (SELECT CAST(strftime(msg_ts, '%Y%m%d') AS BIGINT) AS batch_id, province, count(*) AS orders, sum(is_success) AS successes FROM facts GROUP BY 1, 2))
WHERE rank <= 10
