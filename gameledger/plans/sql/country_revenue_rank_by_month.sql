WITH g AS (
  SELECT CAST(date_trunc('month', t.datetime) AS DATE) AS month, u.ip_country,
         coalesce(sum(t.order_amount_gross_dollar), 0) AS revenue
  FROM player_dim u JOIN payment_fact t ON u.user_id = t.user_id
  WHERE t.datetime IS NOT NULL
  GROUP BY 1, 2)
SELECT month, ip_country, revenue,
       CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM g
