SELECT g.group_id, e.topic, e."partition", c.until_offset AS committed, e.end_offset,
  e.end_offset - coalesce(c.until_offset, e.start_offset) AS lag
FROM (SELECT DISTINCT group_id FROM offset_commits) g
CROSS JOIN (SELECT topic, "partition", min("offset") AS start_offset, max("offset") + 1 AS end_offset FROM recharge_messages GROUP BY 1, 2) e
LEFT JOIN (SELECT group_id, topic, "partition", arg_max(until_offset, (committed_at, until_offset)) AS until_offset FROM offset_commits GROUP BY 1, 2, 3) c
  ON c.group_id = g.group_id AND c.topic = e.topic AND c."partition" = e."partition"
