-- uses: rate_candidates, daily_rates, staged, merged, priced
WITH new_rows AS (
  SELECT p.* FROM priced p
  WHERE NOT EXISTS (SELECT 1 FROM payment_fact f
                    WHERE f.order_transaction_id = p.order_transaction_id AND f.user_id = p.user_id))
SELECT * FROM new_rows
WHERE user_id NOT IN (SELECT user_id FROM player_dim)
  AND user_id NOT IN (SELECT user_id FROM staged WHERE user_id NOT IN (SELECT user_id FROM player_dim))
