SELECT CAST(row_number() OVER (ORDER BY amount DESC, orders DESC, account_no) AS INTEGER) AS rank, account_no, amount, orders
FROM (SELECT account_no, CAST(sum(fee) AS DECIMAL(18,2)) AS amount, count(*) AS orders FROM facts WHERE is_success = 1 AND account_no IS NOT NULL GROUP BY account_no)
ORDER BY amount DESC, orders DESC, account_no LIMIT 10
