WITH d AS (
  SELECT CAST(datetime AS DATE) AS register_date, app_name, platform, count(*) AS new_users
  FROM player_dim WHERE datetime IS NOT NULL GROUP BY 1, 2, 3)
SELECT register_date, app_name, platform, new_users,
       sum(new_users) OVER (PARTITION BY app_name, platform ORDER BY register_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_users
FROM d
