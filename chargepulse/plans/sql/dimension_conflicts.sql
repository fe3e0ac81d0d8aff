SELECT code, count(*) AS lines, count(DISTINCT name) AS distinct_names, arg_max(name, line_no) AS winning_name
FROM (SELECT line_no, string_split(line, ' ')[1] AS code, string_split(line, ' ')[2] AS name FROM province_lines)
GROUP BY code HAVING count(*) >= 2
