SELECT line_id AS index, client_mobile_device, client_mobile_os, datetime, ip_country, platform, user_id, version,
       app_code, app_name
FROM checked_lines
WHERE log = 'log_user_register' AND NOT blank AND reason IS NULL
