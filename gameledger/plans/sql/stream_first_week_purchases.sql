SELECT r.index AS register_index, r.user_id, r.datetime AS registered_at,
       count(DISTINCT p.order_transaction_id) AS transactions, min(p.datetime) AS first_purchase_at
FROM register_log r
LEFT JOIN purchase_log p
  ON p.user_id = r.user_id AND p.order_transaction_id IS NOT NULL
 AND CAST(p.datetime AS DATE) BETWEEN CAST(r.datetime AS DATE) AND CAST(r.datetime AS DATE) + 7
WHERE r.user_id IS NOT NULL AND r.datetime IS NOT NULL
GROUP BY ALL
