SELECT request_id, count(*) AS copies, count(DISTINCT (topic, "partition")) AS partitions,
  min(msg_ts) AS first_msg_ts, max(msg_ts) AS last_msg_ts, count(DISTINCT value) = 1 AS identical
FROM msg WHERE parsed AND lower(service_name) = 'rechargenotifyreq' AND request_id IS NOT NULL
GROUP BY request_id HAVING count(*) >= 2
