WITH all_users AS (
  SELECT user_id FROM player_dim
  UNION ALL
  SELECT user_id FROM new_user_rows WHERE reason IS NULL),
all_tx AS (
  SELECT user_id, order_transaction_id, order_amount_gross_dollar FROM payment_fact
  UNION ALL
  SELECT user_id, order_transaction_id, order_amount_gross_dollar FROM new_tx_rows WHERE reason IS NULL),
players AS (SELECT DISTINCT user_id FROM all_users),
per_user AS (
  SELECT user_id, sum(CAST(order_amount_gross_dollar * 100 AS HUGEINT)) AS cents,
         count(order_transaction_id) AS tx, count(*) AS n_rows
  FROM all_tx GROUP BY user_id),
totals AS (
  SELECT count(*) AS players, sum(cents) AS cents, count(CASE WHEN n_rows > 0 THEN 1 END) AS customers,
         coalesce(sum(tx), 0) AS tx
  FROM players p LEFT JOIN per_user t ON p.user_id = t.user_id)
SELECT CAST(players AS BIGINT) AS number_player,
       CAST(cents AS DECIMAL(38,0)) * 0.01 AS revenue,
       CAST(customers AS BIGINT) AS number_customers,
       sign(cents) * ((2 * abs(cents) * 100 + players) // (2 * players)) * 0.0001 AS revenues_per_user,
       CAST(tx AS BIGINT) AS number_of_transaction,
       ((2 * tx * 10000 + players) // (2 * players)) * 0.0001 AS average_of_transactions_per_user
FROM totals
