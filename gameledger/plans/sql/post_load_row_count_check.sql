SELECT 'player_dim' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS expected,
       count(*) = count(DISTINCT user_id) AS passed
FROM player_dim
UNION ALL
SELECT 'payment_fact', count(*), count(DISTINCT order_transaction_id),
       count(*) = count(DISTINCT order_transaction_id)
FROM payment_fact
