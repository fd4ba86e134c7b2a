SELECT line_id, file_name, line_no, log, blank, is_object,
       CASE WHEN t_dev IS NULL OR t_dev IN ('NULL', 'VARCHAR') THEN true ELSE false END AS ok_dev,
       CASE WHEN t_os IS NULL OR t_os IN ('NULL', 'VARCHAR') THEN true ELSE false END AS ok_os,
       CASE WHEN t_cty IS NULL OR t_cty IN ('NULL', 'VARCHAR') THEN true ELSE false END AS ok_cty,
       CASE WHEN t_plat IS NULL OR t_plat IN ('NULL', 'VARCHAR') THEN true ELSE false END AS ok_plat,
       CASE WHEN t_user IS NULL OR t_user IN ('NULL', 'VARCHAR') THEN true ELSE false END AS ok_user,
       CASE WHEN t_ver IS NULL OR t_ver IN ('NULL', 'VARCHAR') THEN true ELSE false END AS ok_ver,
       CASE WHEN t_code IS NULL OR t_code IN ('NULL', 'VARCHAR') THEN true ELSE false END AS ok_code,
       CASE WHEN t_app IS NULL OR t_app IN ('NULL', 'VARCHAR') THEN true ELSE false END AS ok_app,
       CASE WHEN t_prov IS NULL OR t_prov IN ('NULL', 'VARCHAR') THEN true ELSE false END AS ok_prov,
       CASE WHEN t_tid IS NULL OR t_tid IN ('NULL', 'VARCHAR') THEN true ELSE false END AS ok_tid,
       CASE WHEN t_cur IS NULL OR t_cur IN ('NULL', 'VARCHAR') THEN true ELSE false END AS ok_cur,
       (t_dt IS NULL OR t_dt = 'NULL' OR v_dt IS NOT NULL) AS ok_dt,
       (t_lvl IS NULL OR t_lvl = 'NULL' OR v_lvl IS NOT NULL) AS ok_lvl,
       (t_amt IS NULL OR t_amt = 'NULL' OR v_amt IS NOT NULL) AS ok_amt,
       CASE WHEN t_dev = 'VARCHAR' THEN json_extract_string(j, '$.client_mobile_device') END AS client_mobile_device,
       CASE WHEN t_os = 'VARCHAR' THEN json_extract_string(j, '$.client_mobile_os') END AS client_mobile_os,
       v_dt AS datetime,
       v_lvl AS game_basic_level,
       CASE WHEN t_cty = 'VARCHAR' THEN json_extract_string(j, '$.ip_country') END AS ip_country,
       v_amt AS order_amount_gross,
       CASE WHEN t_prov = 'VARCHAR' THEN json_extract_string(j, '$.order_payment_provider') END AS order_payment_provider,
       CASE WHEN t_tid = 'VARCHAR' THEN json_extract_string(j, '$.order_transaction_id') END AS order_transaction_id,
       CASE WHEN t_plat = 'VARCHAR' THEN json_extract_string(j, '$.platform') END AS platform,
       CASE WHEN t_user = 'VARCHAR' THEN json_extract_string(j, '$.user_id') END AS user_id,
       CASE WHEN t_ver = 'VARCHAR' THEN json_extract_string(j, '$.version') END AS version,
       CASE WHEN t_code = 'VARCHAR' THEN json_extract_string(j, '$.app_code') END AS app_code,
       CASE WHEN t_app = 'VARCHAR' THEN json_extract_string(j, '$.app_name') END AS app_name,
       CASE WHEN t_cur = 'VARCHAR' THEN json_extract_string(j, '$.currency') END AS currency
FROM (
  SELECT *,
         CASE WHEN t_dt = 'VARCHAR' AND regexp_matches(s_dt, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$')
                THEN TRY_CAST(replace(regexp_replace(s_dt, 'Z$', ''), 'T', ' ') AS TIMESTAMP)
              WHEN t_dt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(epoch_ms(TRY_CAST(json_extract(j, '$.datetime') AS BIGINT)) AS TIMESTAMP)
         END AS v_dt,
         CASE WHEN lvl BETWEEN -32768 AND 32767 THEN CAST(lvl AS SMALLINT) END AS v_lvl,
         CASE WHEN t_amt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.order_amount_gross') AS DOUBLE)
              WHEN t_amt = 'VARCHAR' AND regexp_matches(s_amt, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
                THEN TRY_CAST(s_amt AS DOUBLE)
         END AS v_amt
  FROM (
    SELECT *,
           json_type(j, '$.client_mobile_device') AS t_dev, json_type(j, '$.client_mobile_os') AS t_os,
           json_type(j, '$.datetime') AS t_dt, json_type(j, '$.game_basic_level') AS t_lvl,
           json_type(j, '$.ip_country') AS t_cty, json_type(j, '$.order_amount_gross') AS t_amt,
           json_type(j, '$.order_payment_provider') AS t_prov, json_type(j, '$.order_transaction_id') AS t_tid,
           json_type(j, '$.platform') AS t_plat, json_type(j, '$.user_id') AS t_user,
           json_type(j, '$.version') AS t_ver, json_type(j, '$.app_code') AS t_code,
           json_type(j, '$.app_name') AS t_app, json_type(j, '$.currency') AS t_cur,
           json_extract_string(j, '$.datetime') AS s_dt,
           json_extract_string(j, '$.order_amount_gross') AS s_amt,
           CASE WHEN json_type(j, '$.game_basic_level') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract(j, '$.game_basic_level') AS BIGINT)
                WHEN json_type(j, '$.game_basic_level') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(j, '$.game_basic_level'), '^[+-]?\d+$')
                  THEN TRY_CAST(json_extract_string(j, '$.game_basic_level') AS BIGINT) END AS lvl
    FROM (
      SELECT line_id, file_name, line_no, split_part(file_name, '/', 1) AS log,
             regexp_matches(line, '^\s*$') AS blank,
             coalesce(json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS is_object,
             CASE WHEN json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' THEN line END AS j
      FROM log_lines)))
