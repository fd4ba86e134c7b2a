SELECT app_name, currency, count(*) AS lines, count(DISTINCT user_id) AS users,
       sum(order_amount_gross) AS local_amount
FROM purchase_log
WHERE order_amount_gross < 0
GROUP BY 1, 2
