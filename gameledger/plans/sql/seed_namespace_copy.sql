SELECT user_id, client_mobile_device, client_mobile_os, datetime, ip_country, platform, version, app_code, app_name
FROM player_dim
