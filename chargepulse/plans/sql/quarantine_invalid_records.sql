SELECT topic, "partition", "offset", msg_ts, status AS reject_reason, value FROM msg
WHERE status NOT IN ('valid', 'other_service')
