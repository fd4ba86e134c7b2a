WITH keyed AS (SELECT * EXCLUDE (index) FROM purchase_log WHERE order_transaction_id IS NOT NULL),
g AS (
  SELECT order_transaction_id, count(*) AS lines,
         count(DISTINCT (datetime, game_basic_level, ip_country, order_amount_gross, order_payment_provider,
                         platform, user_id, version, app_code, app_name, currency)) AS distinct_lines,
         count(DISTINCT order_amount_gross) AS distinct_amounts,
         count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users,
         count(DISTINCT (datetime, game_basic_level, ip_country, order_payment_provider,
                         platform, user_id, version, app_code, app_name, currency)) AS non_amount
  FROM keyed GROUP BY 1 HAVING count(*) >= 2)
SELECT order_transaction_id, lines, distinct_lines, distinct_amounts, CAST(users AS BIGINT) AS users,
       CASE WHEN distinct_lines = 1 THEN 'repeat' WHEN non_amount = 1 THEN 'split' ELSE 'conflict' END AS kind
FROM g
