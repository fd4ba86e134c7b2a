WITH marked AS (
  SELECT user_id, datetime, order_transaction_id,
         CASE WHEN datetime - lag(datetime) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM purchase_log
  WHERE user_id IS NOT NULL AND datetime IS NOT NULL AND order_transaction_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY datetime)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS lines,
       count(DISTINCT order_transaction_id) AS transactions
FROM numbered GROUP BY user_id, session
