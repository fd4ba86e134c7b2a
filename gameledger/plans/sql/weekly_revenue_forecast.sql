WITH timed AS (SELECT * FROM payment_fact WHERE datetime IS NOT NULL),
bounds AS (
  SELECT CAST(date_trunc('week', min(CAST(datetime AS DATE)) + 6) AS DATE) AS first_week,
         CAST(date_trunc('week', max(CAST(datetime AS DATE)) + 1) AS DATE) - 7 AS last_week
  FROM timed),
weekly AS (
  SELECT app_name, CAST(date_trunc('week', datetime) AS DATE) AS week_start,
         CAST(coalesce(sum(order_amount_gross_dollar), 0) AS DOUBLE) AS revenue
  FROM timed GROUP BY 1, 2),
since AS (
  SELECT app_name, greatest(min(week_start), any_value(first_week)) AS since, any_value(last_week) AS last_week
  FROM weekly, bounds GROUP BY 1),
weeks AS (
  SELECT app_name, last_week, CAST(unnest(generate_series(since, last_week, INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM since),
complete AS (
  SELECT s.app_name, s.last_week, coalesce(w.revenue, 0) AS revenue, (s.week_start - DATE '1970-01-05') / 7.0 AS x
  FROM weeks s LEFT JOIN weekly w ON w.app_name IS NOT DISTINCT FROM s.app_name AND w.week_start = s.week_start),
fit AS (
  SELECT app_name, last_week, regr_slope(revenue, x) AS s, regr_intercept(revenue, x) AS i, avg(revenue) AS m,
         count(*) AS weeks_fitted
  FROM complete GROUP BY 1, 2),
future AS (SELECT fit.*, CAST(unnest(range(1, 5)) AS INTEGER) AS k FROM fit)
SELECT app_name, last_week + 7 * k AS week_start,
       greatest(coalesce(i + s * ((last_week + 7 * k - DATE '1970-01-05') / 7.0), m), 0.0) AS forecast_revenue,
       weeks_fitted
FROM future
