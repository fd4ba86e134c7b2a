WITH cohort AS (
  SELECT user_id, CAST(datetime AS DATE) AS reg_day, CAST(date_trunc('week', datetime) AS DATE) AS week_start
  FROM player_dim WHERE datetime IS NOT NULL),
sizes AS (SELECT week_start, count(*) AS users FROM cohort GROUP BY 1),
ages AS (SELECT unnest(range(0, 61)) AS day),
by_age AS (
  SELECT c.week_start, CAST(t.datetime AS DATE) - c.reg_day AS age,
         sum(CAST(t.order_amount_gross_dollar * 100 AS HUGEINT)) AS cents
  FROM cohort c JOIN payment_fact t ON c.user_id = t.user_id
  WHERE t.datetime IS NOT NULL AND CAST(t.datetime AS DATE) - c.reg_day BETWEEN 0 AND 60
  GROUP BY 1, 2),
curve AS (
  SELECT s.week_start, a.day, s.users,
         coalesce((SELECT sum(b.cents) FROM by_age b WHERE b.week_start = s.week_start AND b.age <= a.day), 0) AS cents
  FROM sizes s CROSS JOIN ages a)
SELECT week_start, CAST(day AS INTEGER) AS day, users, CAST(cents AS DECIMAL(38,0)) * 0.01 AS revenue,
       sign(cents) * ((2 * abs(cents) * 100 + users) // (2 * users)) * 0.0001 AS ltv
FROM curve
