WITH paid AS (
  SELECT DISTINCT app_name, user_id, CAST(datetime AS DATE) AS day
  FROM payment_fact WHERE datetime IS NOT NULL AND user_id IS NOT NULL),
days AS (
  SELECT app_name, CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM paid GROUP BY app_name)
SELECT d.app_name, d.day AS purchase_date,
       count(DISTINCT CASE WHEN p.day = d.day THEN p.user_id END) AS payers_1d,
       count(DISTINCT CASE WHEN p.day > d.day - 7 THEN p.user_id END) AS payers_7d,
       count(DISTINCT p.user_id) AS payers_30d
FROM days d
LEFT JOIN paid p ON p.app_name IS NOT DISTINCT FROM d.app_name AND p.day BETWEEN d.day - 29 AND d.day
GROUP BY 1, 2
