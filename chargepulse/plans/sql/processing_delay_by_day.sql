, processed AS (
  SELECT g.group_id, m.topic, m."partition", m."offset", m.msg_ts, timezone('UTC', min(c.committed_at)) AS done
  FROM msg m JOIN (SELECT DISTINCT group_id, topic, "partition" FROM offset_commits) g USING (topic, "partition")
  LEFT JOIN offset_commits c ON c.group_id = g.group_id AND c.topic = m.topic AND c."partition" = m."partition" AND c.until_offset > m."offset"
  GROUP BY ALL
)
SELECT group_id, CAST(msg_ts AS DATE) AS arrival_date, count(*) AS messages, count(*) FILTER (done IS NULL) AS pending,
  avg(epoch_ms(done) - epoch_ms(msg_ts)) AS avg_delay_ms, max(epoch_ms(done) - epoch_ms(msg_ts)) AS max_delay_ms
FROM processed GROUP BY ALL
