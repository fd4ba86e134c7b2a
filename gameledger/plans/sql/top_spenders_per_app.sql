WITH per_user AS (
  SELECT u.app_name, u.user_id, sum(t.order_amount_gross_dollar) AS revenue, count(*) AS transactions
  FROM player_dim u JOIN payment_fact t ON u.user_id = t.user_id
  GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY app_name ORDER BY revenue DESC) AS INTEGER) AS spend_rank
  FROM per_user WHERE revenue IS NOT NULL)
SELECT app_name, user_id, revenue, transactions, spend_rank FROM ranked WHERE spend_rank <= 10
