WITH d AS (
  SELECT app_name, CAST(datetime AS DATE) AS purchase_date,
         coalesce(sum(order_amount_gross_dollar), 0) AS revenue
  FROM payment_fact WHERE datetime IS NOT NULL GROUP BY 1, 2),
span AS (SELECT app_name, min(purchase_date) AS f, max(purchase_date) AS l FROM d GROUP BY 1),
cal AS (
  SELECT app_name, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS purchase_date FROM span),
dense AS (
  SELECT c.app_name, c.purchase_date, coalesce(d.revenue, 0) AS revenue
  FROM cal c LEFT JOIN d ON c.app_name IS NOT DISTINCT FROM d.app_name AND c.purchase_date = d.purchase_date)
SELECT app_name, purchase_date, revenue,
       sum(revenue) OVER (PARTITION BY app_name ORDER BY purchase_date
                          ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d
FROM dense
