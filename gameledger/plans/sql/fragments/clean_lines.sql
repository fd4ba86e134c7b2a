SELECT * FROM clean_log_lines
