SELECT channel, result_code, failures, CAST(failures AS DOUBLE) / channel_orders AS share FROM (
  SELECT coalesce(channel_code, 'none') AS channel, result_code, count(*) AS failures, any_value(n) AS channel_orders FROM facts
  JOIN (SELECT coalesce(channel_code, 'none') AS channel, count(*) AS n FROM facts GROUP BY 1) c ON c.channel = coalesce(facts.channel_code, 'none')
  WHERE is_success = 0 GROUP BY 1, 2)
