(SELECT file_path AS topic, 0 AS "partition", line_no AS "offset", CAST(NULL AS TIMESTAMP) AS msg_ts, encode(text) AS value
 FROM (SELECT DISTINCT ON (file_path, line_no) file_path, line_no,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS text
       FROM log_files)
 WHERE length(text) > 0 AND NOT starts_with(text, '#'))
