SELECT fee, count(*) AS orders, CAST(fee * count(*) AS DECIMAL(18,2)) AS amount,
  CAST(fee * count(*) AS DOUBLE) / (SELECT CAST(sum(fee) AS DOUBLE) FROM facts WHERE is_success = 1) AS revenue_share
FROM facts WHERE is_success = 1 GROUP BY fee
