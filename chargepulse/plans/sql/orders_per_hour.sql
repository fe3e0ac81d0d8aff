SELECT hour_key AS period, count(*) AS orders FROM facts GROUP BY hour_key
