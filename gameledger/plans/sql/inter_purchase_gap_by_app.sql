WITH timed AS (
  SELECT u.app_name, t.user_id, t.datetime
  FROM player_dim u JOIN payment_fact t ON u.user_id = t.user_id
  WHERE t.datetime IS NOT NULL),
gaps AS (
  SELECT app_name,
         epoch_us(datetime - lag(datetime) OVER (PARTITION BY user_id ORDER BY datetime)) / 3600000000.0 AS gap
  FROM timed)
SELECT app_name, count(gap) AS gaps, quantile_disc(gap, 0.5) AS median_gap_hours, avg(gap) AS mean_gap_hours
FROM gaps WHERE gap IS NOT NULL GROUP BY 1
