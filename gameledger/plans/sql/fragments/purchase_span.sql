SELECT CAST(min(datetime) AS DATE) AS first_day, CAST(max(datetime) AS DATE) AS last_day FROM purchase_log
