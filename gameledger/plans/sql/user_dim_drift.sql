-- uses: staged
SELECT d.user_id,
       list_filter([
         CASE WHEN d.client_mobile_device IS DISTINCT FROM s.client_mobile_device THEN 'client_mobile_device' END,
         CASE WHEN d.client_mobile_os IS DISTINCT FROM s.client_mobile_os THEN 'client_mobile_os' END,
         CASE WHEN d.datetime IS DISTINCT FROM s.datetime THEN 'datetime' END,
         CASE WHEN d.ip_country IS DISTINCT FROM s.ip_country THEN 'ip_country' END,
         CASE WHEN d.platform IS DISTINCT FROM s.platform THEN 'platform' END,
         CASE WHEN d.version IS DISTINCT FROM s.version THEN 'version' END,
         CASE WHEN d.app_code IS DISTINCT FROM s.app_code THEN 'app_code' END,
         CASE WHEN d.app_name IS DISTINCT FROM s.app_name THEN 'app_name' END], lambda x: x IS NOT NULL) AS changed
FROM player_dim d JOIN staged s ON d.user_id = s.user_id
WHERE len(list_filter([
         d.client_mobile_device IS DISTINCT FROM s.client_mobile_device,
         d.client_mobile_os IS DISTINCT FROM s.client_mobile_os,
         d.datetime IS DISTINCT FROM s.datetime,
         d.ip_country IS DISTINCT FROM s.ip_country,
         d.platform IS DISTINCT FROM s.platform,
         d.version IS DISTINCT FROM s.version,
         d.app_code IS DISTINCT FROM s.app_code,
         d.app_name IS DISTINCT FROM s.app_name], lambda x: x)) > 0
