-- source: topic_and_log_source
, missing AS (
  SELECT DISTINCT ON (request_id) hour_key, fee FROM facts
  WHERE "partition" = -1 AND request_id NOT IN (SELECT request_id FROM facts WHERE "partition" >= 0)
  ORDER BY request_id, topic, "offset"
)
SELECT hour_key, count(*) FILTER (known) AS topic_orders, count(*) FILTER (NOT known) AS missing_orders,
  CAST(sum(fee) AS DECIMAL(18,2)) AS amount, CAST(coalesce(sum(fee) FILTER (NOT known), 0) AS DECIMAL(18,2)) AS missing_amount
FROM (SELECT hour_key, fee, true AS known FROM facts WHERE "partition" >= 0 UNION ALL SELECT hour_key, fee, false FROM missing)
GROUP BY hour_key
