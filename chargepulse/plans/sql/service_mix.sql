SELECT service_name, count(*) AS messages, coalesce(lower(service_name) = 'rechargenotifyreq', false) AS kept
FROM msg WHERE parsed GROUP BY service_name
