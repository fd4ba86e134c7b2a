WITH g AS (
  SELECT order_payment_provider, platform, count(*) AS transactions,
         coalesce(sum(CAST(order_amount_gross_dollar * 100 AS HUGEINT)), 0) AS cents
  FROM payment_fact GROUP BY 1, 2),
t AS (SELECT sum(cents) AS total FROM g)
SELECT order_payment_provider, platform, transactions,
       CAST(cents AS DECIMAL(38,0)) * 0.01 AS revenue,
       CASE WHEN total = 0 THEN NULL
            ELSE sign(cents) * sign(total) * ((2 * abs(cents) * 10000 + abs(total)) // (2 * abs(total))) * 0.0001 END AS revenue_share
FROM g, t
