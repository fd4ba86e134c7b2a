SELECT s.*,
       CASE WHEN s.user_id IN (SELECT user_id FROM staged GROUP BY user_id HAVING count(*) > 1) THEN 'duplicate_key'
            WHEN length(s.client_mobile_device) > 64 OR length(s.client_mobile_os) > 64
              OR length(rtrim(s.ip_country)) > 2 OR length(s.platform) > 8 OR length(s.user_id) > 64
              OR length(s.version) > 32 OR length(s.app_code) > 10 OR length(s.app_name) > 64 THEN 'width'
       END AS reason
FROM staged s
WHERE s.user_id NOT IN (SELECT user_id FROM player_dim)
