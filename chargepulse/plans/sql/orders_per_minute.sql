SELECT minute_key AS period, count(*) AS orders FROM facts GROUP BY minute_key
