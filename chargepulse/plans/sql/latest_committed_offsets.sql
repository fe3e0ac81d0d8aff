SELECT group_id, topic, "partition", arg_max(until_offset, (committed_at, until_offset)) AS until_offset, max(committed_at) AS committed_at
FROM offset_commits GROUP BY group_id, topic, "partition"
