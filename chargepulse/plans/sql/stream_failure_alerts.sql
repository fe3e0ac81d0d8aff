SELECT province, first(topic ORDER BY n) AS topic, first("partition" ORDER BY n) AS "partition", first("offset" ORDER BY n) AS "offset",
  min(msg_ts) AS started_at, (list(msg_ts ORDER BY n))[5] AS opened_at, min(closed_at) AS closed_at, count(*) AS failures
FROM (SELECT *, row_number() OVER o AS n, sum(is_success) OVER o AS run,
        min(CASE WHEN is_success = 1 THEN msg_ts END) OVER (o ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS closed_at
      FROM facts WINDOW o AS (PARTITION BY province ORDER BY msg_ts, topic, "partition", "offset"))
WHERE is_success = 0
GROUP BY province, run
HAVING count(*) >= 5
