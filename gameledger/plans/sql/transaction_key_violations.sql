-- uses: rate_candidates, daily_rates, staged, merged, priced
WITH new_rows AS (
  SELECT p.* FROM priced p
  WHERE NOT EXISTS (SELECT 1 FROM payment_fact f
                    WHERE f.order_transaction_id = p.order_transaction_id AND f.user_id = p.user_id)),
both_rows AS (
  SELECT order_transaction_id, user_id, 1 AS e, 0 AS n FROM payment_fact
  UNION ALL
  SELECT order_transaction_id, user_id, 0, 1 FROM new_rows)
SELECT order_transaction_id, CAST(sum(e) AS BIGINT) AS existing_rows, CAST(sum(n) AS BIGINT) AS new_rows,
       count(DISTINCT user_id) AS users
FROM both_rows GROUP BY 1 HAVING count(*) > 1
