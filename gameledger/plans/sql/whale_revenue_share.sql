WITH spend AS (
  SELECT u.app_name, u.user_id, sum(t.order_amount_gross_dollar) AS revenue
  FROM player_dim u JOIN payment_fact t ON u.user_id = t.user_id
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app_name ORDER BY revenue DESC, user_id) AS pos,
         count(*) OVER (PARTITION BY app_name) AS n
  FROM spend WHERE revenue IS NOT NULL),
g AS (
  SELECT app_name, max(n) AS payers, CAST(ceil(max(n) * 0.01) AS BIGINT) AS top_payers,
         sum(revenue) FILTER (WHERE pos <= ceil(n * 0.01)) AS top_revenue,
         sum(revenue) AS total_revenue
  FROM ranked GROUP BY 1)
SELECT app_name, payers, top_payers, top_revenue, total_revenue,
       CASE WHEN total_revenue = 0 THEN NULL
            ELSE sign(top_revenue) * sign(total_revenue)
                 * ((2 * abs(CAST(top_revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(total_revenue * 100 AS HUGEINT)))
                    // (2 * abs(CAST(total_revenue * 100 AS HUGEINT)))) * 0.0001 END AS top_share
FROM g
