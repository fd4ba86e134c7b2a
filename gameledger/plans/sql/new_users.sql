WITH timed AS (
  SELECT * FROM register_log WHERE user_id IS NOT NULL AND datetime IS NOT NULL),
firsts AS (SELECT user_id, min(datetime) AS first_at FROM timed GROUP BY 1),
staged AS (
  SELECT DISTINCT r.client_mobile_device, r.client_mobile_os, r.datetime, r.ip_country,
         lower(r.platform) AS platform, r.user_id, r.version, r.app_code, r.app_name
  FROM timed r JOIN firsts f ON r.user_id = f.user_id AND r.datetime = f.first_at)
SELECT * FROM staged WHERE user_id NOT IN (SELECT user_id FROM player_dim)
