WITH per_user AS (
  SELECT u.app_name, u.user_id, count(t.order_transaction_id) AS tx
  FROM player_dim u JOIN payment_fact t ON u.user_id = t.user_id
  GROUP BY 1, 2),
g AS (
  SELECT app_name, count(*) FILTER (WHERE tx >= 1) AS payers,
         count(*) FILTER (WHERE tx >= 2) AS repeat_payers,
         sum(tx) FILTER (WHERE tx >= 1) AS tx
  FROM per_user GROUP BY 1)
SELECT app_name, payers, repeat_payers,
       ((2 * repeat_payers * 10000 + payers) // (2 * payers)) * 0.0001 AS repeat_rate,
       ((2 * tx * 10000 + payers) // (2 * payers)) * 0.0001 AS transactions_per_payer
FROM g WHERE payers > 0
