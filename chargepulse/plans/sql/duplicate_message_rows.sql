SELECT topic, "partition", "offset", count(*) AS copies,
  count(DISTINCT coalesce(hex(value), 'null')) = 1 AND count(DISTINCT msg_ts) = 1 AS same_value
FROM recharge_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1
