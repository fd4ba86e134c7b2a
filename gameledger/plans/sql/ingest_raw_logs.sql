-- uses: clean_lines as log_lines, parsed_lines, checked_lines
SELECT log, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded
FROM checked_lines
WHERE NOT blank AND log IN ('log_user_register', 'log_monetization_transaction')
GROUP BY log
