SELECT group_id, topic, "partition", commit_no, committed_at, until_offset, previous_offset,
  CASE WHEN commit_no = 1 THEN 'first' WHEN until_offset > previous_offset THEN 'advance'
       WHEN until_offset = previous_offset THEN 'idle' ELSE 'reset' END AS kind
FROM (
  SELECT *, row_number() OVER w AS commit_no, lag(until_offset) OVER w AS previous_offset
  FROM (SELECT DISTINCT group_id, topic, "partition", committed_at, until_offset FROM offset_commits)
  WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, until_offset)
)
