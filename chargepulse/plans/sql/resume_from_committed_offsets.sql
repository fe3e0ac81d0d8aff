SELECT s.topic, s."partition", s.start_offset, count(*) AS messages,
  count(*) FILTER (WHERE m.parsed AND lower(m.service_name) = 'rechargenotifyreq') AS notices, max(m."offset") AS last_offset
FROM (SELECT topic, "partition", arg_max(until_offset, (committed_at, until_offset)) AS start_offset FROM offset_commits WHERE group_id = 'kpi-main' GROUP BY 1, 2) s
JOIN msg m ON m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= s.start_offset
GROUP BY 1, 2, 3
