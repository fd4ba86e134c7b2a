WITH ranked AS (
  SELECT t.user_id, t.datetime, t.order_transaction_id, t.order_amount_gross_dollar,
         row_number() OVER (PARTITION BY t.user_id ORDER BY t.datetime, t.order_transaction_id) AS rn
  FROM payment_fact t
  WHERE t.datetime IS NOT NULL AND t.user_id IN (SELECT user_id FROM player_dim))
SELECT r.user_id, r.datetime AS first_purchase_at, r.order_transaction_id,
       r.order_amount_gross_dollar,
       CAST(CAST(r.datetime AS DATE) - CAST(u.datetime AS DATE) AS INTEGER) AS days_to_first_purchase
FROM ranked r JOIN player_dim u ON r.user_id = u.user_id
WHERE r.rn = 1
