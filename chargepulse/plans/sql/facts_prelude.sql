-- Validated order facts of recharge_messages, restated in DuckDB SQL.
-- Jobs over landed log lines replace the marked source by log_source.sql.
-- Defines the views msg (distinct messages, decoded and classified),
-- dim (province lookup, last line wins) and facts (valid notices).
WITH msg AS (
  SELECT *,
    CASE WHEN NOT parsed THEN 'malformed_json'
         WHEN service_name IS NULL THEN 'missing_service'
         WHEN lower(service_name) <> 'rechargenotifyreq' THEN 'other_service'
         WHEN result_code IS NULL THEN 'missing_result'
         WHEN result_code = '0000' AND (charge_fee IS NULL
              OR NOT regexp_full_match(charge_fee, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              OR TRY_CAST(charge_fee AS DECIMAL(18,2)) IS NULL) THEN 'bad_fee'
         WHEN request_id IS NULL OR length(request_id) < 18
              OR NOT regexp_full_match(substr(request_id, 1, 17), '[0-9]{17}')
              OR try_strptime(substr(request_id, 1, 17), '%Y%m%d%H%M%S%g') IS NULL THEN 'bad_request_id'
         WHEN notify_time IS NULL OR NOT regexp_full_match(notify_time, '[0-9]{17}')
              OR try_strptime(notify_time, '%Y%m%d%H%M%S%g') IS NULL THEN 'bad_notify_time'
         ELSE 'valid' END AS status
  FROM (
    SELECT topic, "partition", "offset", msg_ts, value, parsed,
      jt->>'$.serviceName' AS service_name,
      jt->>'$.bussinessRst' AS result_code,
      jt->>'$.chargefee' AS charge_fee,
      jt->>'$.requestId' AS request_id,
      jt->>'$.receiveNotifyTime' AS notify_time,
      jt->>'$.provinceCode' AS province_code,
      jt->>'$.accountNo' AS account_no,
      jt->>'$.channelCode' AS channel_code
    FROM (
      SELECT *, CASE WHEN parsed THEN t END AS jt FROM (
      SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false) AS parsed
      FROM (
        SELECT *, try(decode(value)) AS t
        FROM /*source*/(SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", timezone('UTC', msg_ts) AS msg_ts, value
              FROM recharge_messages)/*end source*/
      ))
    )
  )
),
dim AS (
  SELECT code, arg_max(name, line_no) AS name, max(line_no) AS line_no
  FROM (SELECT line_no, string_split(line, ' ')[1] AS code, string_split(line, ' ')[2] AS name FROM province_lines)
  GROUP BY code
),
facts AS (
  SELECT m.topic, m."partition", m."offset", m.msg_ts, m.request_id,
    substr(m.request_id, 1, 18) AS request_key, substr(m.request_id, 1, 12) AS minute_key,
    substr(m.request_id, 1, 10) AS hour_key, substr(m.request_id, 1, 8) AS day_key,
    strptime(substr(m.request_id, 1, 17), '%Y%m%d%H%M%S%g') AS request_ts,
    strptime(m.notify_time, '%Y%m%d%H%M%S%g') AS notify_ts,
    epoch_ms(strptime(m.notify_time, '%Y%m%d%H%M%S%g')) - epoch_ms(strptime(substr(m.request_id, 1, 17), '%Y%m%d%H%M%S%g')) AS latency_ms,
    CASE WHEN m.result_code = '0000' THEN 1 ELSE 0 END AS is_success,
    CASE WHEN m.result_code = '0000' THEN CAST(m.charge_fee AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END AS fee,
    m.result_code, m.province_code, m.account_no, m.channel_code,
    coalesce(d.name, 'UNKNOWN') AS province, d.code IS NOT NULL AS province_matched
  FROM msg m LEFT JOIN dim d ON m.province_code = d.code
  WHERE m.status = 'valid'
)
