WITH joined AS (
  SELECT u.app_name, u.platform, u.user_id,
         CAST(t.order_amount_gross_dollar * 100 AS HUGEINT) AS cents
  FROM player_dim u LEFT JOIN payment_fact t ON u.user_id = t.user_id),
g AS (
  SELECT app_name, platform, sum(cents) AS cents, count(DISTINCT user_id) AS users
  FROM joined GROUP BY app_name, platform)
SELECT app_name, platform,
       sign(cents) * ((2 * abs(cents) + users) // (2 * users)) * 0.01 AS revenue_average_per_user
FROM g
ORDER BY app_name ASC NULLS LAST, platform ASC NULLS LAST
