SELECT * FROM clean_purchase_log
