-- uses: rate_candidates, daily_rates, staged, merged, priced, new_user_rows, new_tx_rows
SELECT app_code, outcome, count(*) AS lines, count(DISTINCT order_transaction_id) AS transactions
FROM (
  SELECT p.app_code, p.order_transaction_id,
         CASE WHEN p.order_transaction_id IS NULL OR p.user_id IS NULL THEN 'no_key'
              WHEN EXISTS (SELECT 1 FROM payment_fact f
                           WHERE f.order_transaction_id = p.order_transaction_id AND f.user_id = p.user_id) THEN 'loaded'
              ELSE coalesce(n.reason, 'appended') END AS outcome
  FROM purchase_log p
  LEFT JOIN (SELECT order_transaction_id, user_id, min(reason) AS reason FROM new_tx_rows GROUP BY 1, 2) n
    ON n.order_transaction_id = p.order_transaction_id AND n.user_id = p.user_id)
GROUP BY 1, 2
