SELECT day_key, count(*) AS orders, count(DISTINCT account_no) AS accounts,
  count(DISTINCT account_no) FILTER (WHERE is_success = 1) AS paying_accounts
FROM facts GROUP BY day_key
