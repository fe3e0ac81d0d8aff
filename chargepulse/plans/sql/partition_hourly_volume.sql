SELECT topic, "partition", date_trunc('hour', timezone('UTC', msg_ts)) AS hour_start, count(*) AS messages, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM recharge_messages) GROUP BY 1, 2, 3
