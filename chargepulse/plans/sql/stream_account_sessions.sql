SELECT account_no, min(request_ts) AS session_start, max(request_ts) AS session_end, count(*) AS attempts,
  CAST(count(*) - sum(is_success) AS BIGINT) AS failures, max(is_success) = 1 AS succeeded
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_ms(request_ts) - epoch_ms(prev) >= 600000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY account_no ORDER BY request_ts, topic, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, lag(request_ts) OVER (PARTITION BY account_no ORDER BY request_ts, topic, "partition", "offset") AS prev FROM facts WHERE account_no IS NOT NULL))
GROUP BY account_no, sid
