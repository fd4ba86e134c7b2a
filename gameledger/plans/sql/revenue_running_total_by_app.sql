WITH d AS (
  SELECT app_name, CAST(datetime AS DATE) AS purchase_date,
         coalesce(sum(order_amount_gross_dollar), 0) AS revenue
  FROM payment_fact WHERE datetime IS NOT NULL GROUP BY 1, 2)
SELECT app_name, purchase_date, revenue,
       sum(revenue) OVER (PARTITION BY app_name ORDER BY purchase_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM d
