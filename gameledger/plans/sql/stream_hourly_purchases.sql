SELECT date_trunc('hour', datetime) AS hour, currency, count(*) AS lines, sum(order_amount_gross) AS local_amount
FROM purchase_log
WHERE datetime IS NOT NULL AND user_id IS NOT NULL AND order_transaction_id IS NOT NULL
GROUP BY 1, 2
