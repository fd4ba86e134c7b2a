WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', datetime) AS DATE) AS week
  FROM payment_fact WHERE datetime IS NOT NULL AND user_id IS NOT NULL),
firsts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_payers FROM firsts GROUP BY 1),
offsets AS (SELECT unnest(range(0, 9)) AS week_offset),
act AS (
  SELECT f.cohort_week, CAST((a.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_payers
  FROM active a JOIN firsts f ON a.user_id = f.user_id GROUP BY 1, 2)
SELECT s.cohort_week, CAST(o.week_offset AS INTEGER) AS week_offset, s.cohort_payers,
       coalesce(a.active_payers, 0) AS active_payers,
       ((2 * coalesce(a.active_payers, 0) * 10000 + s.cohort_payers) // (2 * s.cohort_payers)) * 0.0001 AS retention
FROM sizes s CROSS JOIN offsets o
LEFT JOIN act a ON a.cohort_week = s.cohort_week AND a.week_offset = o.week_offset
