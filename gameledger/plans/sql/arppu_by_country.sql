WITH joined AS (
  SELECT u.ip_country, t.user_id,
         CAST(t.order_amount_gross_dollar * 100 AS HUGEINT) AS cents
  FROM player_dim u JOIN payment_fact t ON u.user_id = t.user_id),
g AS (
  SELECT ip_country, sum(cents) AS cents, count(DISTINCT user_id) AS payers
  FROM joined GROUP BY ip_country)
SELECT ip_country,
       sign(cents) * ((2 * abs(cents) + payers) // (2 * payers)) * 0.01 AS revenue_usd_average_per_customer
FROM g
ORDER BY revenue_usd_average_per_customer DESC NULLS FIRST, ip_country ASC NULLS LAST
