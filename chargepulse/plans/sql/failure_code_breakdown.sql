SELECT province, result_code, failures, CAST(failures AS DOUBLE) / province_orders AS share FROM (
  SELECT province, result_code, count(*) AS failures, any_value(n) AS province_orders FROM facts
  JOIN (SELECT province, count(*) AS n FROM facts GROUP BY province) USING (province)
  WHERE is_success = 0 GROUP BY province, result_code)
