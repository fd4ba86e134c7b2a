-- uses: rate_candidates, daily_rates, staged, merged, priced
SELECT f.order_transaction_id, f.user_id, f.order_amount_gross AS loaded_amount,
       p.order_amount_gross AS current_amount, f.order_amount_gross_dollar AS loaded_dollar,
       p.order_amount_gross_dollar AS current_dollar
FROM payment_fact f JOIN priced p
  ON f.order_transaction_id = p.order_transaction_id AND f.user_id = p.user_id
WHERE f.order_amount_gross IS DISTINCT FROM p.order_amount_gross
   OR f.order_amount_gross_dollar IS DISTINCT FROM p.order_amount_gross_dollar
