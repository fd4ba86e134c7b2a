WITH cohort AS (
  SELECT user_id, CAST(datetime AS DATE) AS d
  FROM player_dim
  WHERE datetime >= TIMESTAMP '2020-06-01 00:00:00' AND datetime < TIMESTAMP '2020-07-01 00:00:00'),
horizons AS (SELECT unnest([0, 3, 7, 15, 30]) AS h),
days AS (SELECT DISTINCT d FROM cohort)
SELECT days.d AS fecha, CAST(horizons.h AS INTEGER) AS "interval",
       (SELECT sum(t.order_amount_gross_dollar)
        FROM cohort c JOIN payment_fact t ON c.user_id = t.user_id
        WHERE c.d = days.d
          AND CAST(t.datetime AS DATE) >= c.d
          AND CAST(t.datetime AS DATE) <= c.d + CAST(horizons.h AS INTEGER)) AS revenue_dollar
FROM days, horizons
ORDER BY 1, 2
