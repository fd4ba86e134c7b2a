SELECT * FROM clean_register_log
