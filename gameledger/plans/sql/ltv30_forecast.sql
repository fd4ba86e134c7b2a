WITH daily AS (
  SELECT t.user_id, u.app_name, CAST(t.datetime AS DATE) AS day, sum(t.order_amount_gross_dollar) AS rev
  FROM payment_fact t JOIN player_dim u ON t.user_id = u.user_id
  WHERE t.datetime IS NOT NULL
  GROUP BY 1, 2, 3),
firsts AS (SELECT user_id, min(day) AS first_purchase_date FROM daily GROUP BY 1),
span AS (SELECT max(day) AS end_day FROM daily),
per_user AS (
  SELECT d.user_id, d.app_name, f.first_purchase_date,
         coalesce(sum(d.rev) FILTER (WHERE d.day - f.first_purchase_date < 7), 0) AS early,
         coalesce(sum(d.rev) FILTER (WHERE d.day - f.first_purchase_date < 30), 0) AS horizon,
         f.first_purchase_date + 29 <= (SELECT end_day FROM span) AS observed
  FROM daily d JOIN firsts f ON d.user_id = f.user_id
  GROUP BY 1, 2, 3),
mult AS (
  SELECT app_name, CAST(sum(horizon) AS DOUBLE) / CAST(sum(early) AS DOUBLE) AS m
  FROM per_user WHERE observed GROUP BY 1)
SELECT p.user_id, p.app_name, p.first_purchase_date, CAST(p.early AS DECIMAL(28,2)) AS early_revenue,
       CAST(p.early AS DOUBLE) * coalesce(m.m, 1.0) AS forecast_revenue_30d,
       CASE WHEN p.observed THEN CAST(p.horizon AS DECIMAL(28,2)) END AS actual_revenue_30d
FROM per_user p LEFT JOIN mult m ON p.app_name IS NOT DISTINCT FROM m.app_name
