WITH per_user AS (
  SELECT user_id, count(*) AS n, sum(CAST(order_amount_gross_dollar * 100 AS HUGEINT)) AS cents
  FROM payment_fact GROUP BY 1),
g AS (
  SELECT CAST(date_trunc('month', u.datetime) AS DATE) AS cohort_month, u.app_name,
         count(DISTINCT u.user_id) AS users,
         count(p.n) AS payers,
         sum(p.cents) AS cents
  FROM player_dim u LEFT JOIN per_user p ON u.user_id = p.user_id
  WHERE u.datetime IS NOT NULL
  GROUP BY 1, 2)
SELECT cohort_month, app_name, users, payers,
       CAST(cents AS DECIMAL(38,0)) * 0.01 AS revenue,
       sign(cents) * ((2 * abs(cents) * 100 + users) // (2 * users)) * 0.0001 AS arpu
FROM g
