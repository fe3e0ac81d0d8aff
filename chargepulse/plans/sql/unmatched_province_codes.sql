SELECT province_code, count(*) AS orders, coalesce(bool_or(trim(province_code) IN (SELECT code FROM dim)), false) AS trimmed_match
FROM facts WHERE NOT province_matched GROUP BY province_code
