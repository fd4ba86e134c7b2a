SELECT *,
       CASE WHEN blank THEN NULL
            WHEN NOT is_object THEN 'malformed'
            WHEN log = 'log_user_register' AND NOT (ok_dev AND ok_os AND ok_dt AND ok_cty AND ok_plat AND ok_user AND ok_ver AND ok_code AND ok_app) THEN 'type'
            WHEN log = 'log_monetization_transaction' AND NOT (ok_dt AND ok_lvl AND ok_cty AND ok_amt AND ok_prov AND ok_tid AND ok_plat AND ok_user AND ok_ver AND ok_code AND ok_app AND ok_cur) THEN 'type'
            WHEN log = 'log_user_register' AND (length(client_mobile_device) > 64 OR length(client_mobile_os) > 64
                 OR length(rtrim(ip_country)) > 2 OR length(platform) > 8 OR length(user_id) > 64
                 OR length(version) > 32 OR length(app_code) > 10 OR length(app_name) > 64) THEN 'width'
            WHEN log = 'log_monetization_transaction' AND (length(rtrim(ip_country)) > 2 OR length(order_payment_provider) > 16
                 OR length(order_transaction_id) > 255 OR length(platform) > 8 OR length(user_id) > 64
                 OR length(version) > 32 OR length(app_code) > 10 OR length(app_name) > 64 OR length(currency) > 10) THEN 'width'
       END AS reason
FROM parsed_lines
