SELECT strftime(CAST(min(datetime) AS DATE), '%Y-%m-%d') AS first_day,
       strftime(CAST(max(datetime) AS DATE), '%Y-%m-%d') AS last_day
FROM purchase_log
