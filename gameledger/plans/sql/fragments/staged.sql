SELECT DISTINCT r.client_mobile_device, r.client_mobile_os, r.datetime, r.ip_country,
       lower(r.platform) AS platform, r.user_id, r.version, r.app_code, r.app_name
FROM register_log r
JOIN (SELECT user_id, min(datetime) AS first_at FROM register_log
      WHERE user_id IS NOT NULL AND datetime IS NOT NULL GROUP BY 1) f
  ON r.user_id = f.user_id AND r.datetime = f.first_at
