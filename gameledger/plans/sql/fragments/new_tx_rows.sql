SELECT n.*,
       CASE WHEN n.order_transaction_id IN (
                 SELECT order_transaction_id FROM (
                   SELECT order_transaction_id FROM payment_fact
                   UNION ALL
                   SELECT p.order_transaction_id FROM priced p
                   WHERE NOT EXISTS (SELECT 1 FROM payment_fact f
                                     WHERE f.order_transaction_id = p.order_transaction_id AND f.user_id = p.user_id))
                 GROUP BY 1 HAVING count(*) > 1) THEN 'duplicate_key'
            WHEN length(rtrim(n.ip_country)) > 2 OR length(n.order_payment_provider) > 16
              OR length(n.order_transaction_id) > 255 OR length(n.platform) > 8 OR length(n.user_id) > 64
              OR length(n.version) > 32 OR length(n.app_code) > 10 OR length(n.app_name) > 64
              OR length(n.currency) > 10 THEN 'width'
            WHEN n.user_id NOT IN (SELECT user_id FROM player_dim)
             AND n.user_id NOT IN (SELECT user_id FROM new_user_rows WHERE reason IS NULL) THEN 'orphan'
       END AS reason
FROM (SELECT p.* FROM priced p
      WHERE NOT EXISTS (SELECT 1 FROM payment_fact f
                        WHERE f.order_transaction_id = p.order_transaction_id AND f.user_id = p.user_id)) n
