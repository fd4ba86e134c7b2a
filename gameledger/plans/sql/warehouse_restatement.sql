-- uses: rate_candidates, daily_rates, staged, merged, priced
SELECT f.datetime, f.game_basic_level, f.ip_country,
       CASE WHEN t.dollar IS NULL THEN f.order_amount_gross ELSE t.gross END AS order_amount_gross,
       coalesce(t.dollar, f.order_amount_gross_dollar) AS order_amount_gross_dollar,
       f.order_payment_provider, f.order_transaction_id, f.platform, f.user_id, f.version, f.app_code, f.app_name, f.currency
FROM payment_fact f
LEFT JOIN (
  SELECT order_transaction_id, user_id, min(order_amount_gross) AS gross, min(order_amount_gross_dollar) AS dollar
  FROM priced GROUP BY 1, 2 HAVING count(*) = 1) t
  ON t.order_transaction_id = f.order_transaction_id AND t.user_id = f.user_id
