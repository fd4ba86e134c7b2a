-- uses: parsed_lines, checked_lines
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE reason IN ('malformed', 'type')) AS rejected,
       min(datetime) FILTER (WHERE reason IS NULL OR reason = 'width') AS min_time,
       max(datetime) FILTER (WHERE reason IS NULL OR reason = 'width') AS max_time,
       max(line_no) AS max_line_no
FROM checked_lines
GROUP BY file_name
