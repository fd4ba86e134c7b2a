-- uses: rate_candidates, daily_rates, staged, merged, priced
SELECT p.* FROM priced p
WHERE NOT EXISTS (SELECT 1 FROM payment_fact f
                  WHERE f.order_transaction_id = p.order_transaction_id AND f.user_id = p.user_id)
