SELECT CAST(msg_ts AS DATE) AS arrival_day, status AS reject_reason, count(*) AS rejected
FROM msg WHERE status NOT IN ('valid', 'other_service') GROUP BY 1, 2
