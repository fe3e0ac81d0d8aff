, booked AS (
  SELECT DISTINCT ON (request_id) channel_code, CAST(msg_ts AS DATE) AS booking_date, fee,
    CAST(request_ts AS DATE) <> CAST(msg_ts AS DATE) AS adjusted
  FROM facts WHERE is_success = 1 ORDER BY request_id, msg_ts, topic, "partition", "offset"
),
days AS (
  SELECT channel_code, booking_date, count(*) AS orders, CAST(sum(fee) AS DECIMAL(18,2)) AS amount,
    count(*) FILTER (adjusted) AS adjustment_orders,
    CAST(coalesce(sum(fee) FILTER (adjusted), 0) AS DECIMAL(18,2)) AS adjustment_amount
  FROM booked GROUP BY ALL
)
SELECT *, CAST(sum(amount) OVER (PARTITION BY channel_code ORDER BY booking_date) AS DECIMAL(18,2)) AS balance FROM days
