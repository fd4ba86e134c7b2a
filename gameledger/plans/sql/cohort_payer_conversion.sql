WITH cohort AS (
  SELECT user_id, CAST(datetime AS DATE) AS d
  FROM player_dim
  WHERE datetime >= TIMESTAMP '2020-06-01 00:00:00' AND datetime < TIMESTAMP '2020-07-01 00:00:00'),
horizons AS (SELECT unnest([0, 3, 7, 15, 30]) AS h),
sizes AS (SELECT d, count(*) AS cohort_users FROM cohort GROUP BY d),
paid AS (
  SELECT s.d, h.h,
         (SELECT count(DISTINCT c.user_id)
          FROM cohort c JOIN payment_fact t ON c.user_id = t.user_id
          WHERE c.d = s.d AND CAST(t.datetime AS DATE) BETWEEN c.d AND c.d + CAST(h.h AS INTEGER)) AS payers,
         s.cohort_users
  FROM sizes s, horizons h)
SELECT d AS register_date, CAST(h AS INTEGER) AS horizon, CAST(cohort_users AS BIGINT) AS cohort_users,
       CAST(payers AS BIGINT) AS payers,
       ((2 * payers * 10000 + cohort_users) // (2 * cohort_users)) * 0.0001 AS conversion
FROM paid
ORDER BY 1, 2
