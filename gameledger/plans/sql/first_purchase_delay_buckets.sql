WITH firsts AS (
  SELECT u.user_id, u.app_name,
         CAST(min(t.datetime) AS DATE) - CAST(u.datetime AS DATE) AS days
  FROM player_dim u JOIN payment_fact t ON u.user_id = t.user_id
  WHERE t.datetime IS NOT NULL
  GROUP BY u.user_id, u.app_name, u.datetime),
b AS (
  SELECT app_name,
         CASE WHEN days < 0 THEN 'before' WHEN days = 0 THEN '0' WHEN days = 1 THEN '1'
              WHEN days <= 3 THEN '2-3' WHEN days <= 7 THEN '4-7' WHEN days <= 14 THEN '8-14'
              WHEN days <= 30 THEN '15-30' ELSE '31+' END AS bucket
  FROM firsts WHERE days IS NOT NULL),
g AS (SELECT app_name, bucket, count(*) AS payers FROM b GROUP BY 1, 2),
totals AS (SELECT app_name, sum(payers) AS total FROM g GROUP BY 1)
SELECT g.app_name, g.bucket, g.payers,
       ((2 * g.payers * 10000 + t.total) // (2 * t.total)) * 0.0001 AS share
FROM g JOIN totals t ON g.app_name IS NOT DISTINCT FROM t.app_name
