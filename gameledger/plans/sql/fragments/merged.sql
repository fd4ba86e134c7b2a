SELECT datetime, game_basic_level, ip_country, order_payment_provider, order_transaction_id, platform,
       user_id, version, app_code, app_name, currency, sum(order_amount_gross) AS amount
FROM (
  SELECT n.datetime, n.game_basic_level, n.ip_country, n.order_amount_gross, n.order_payment_provider,
         n.order_transaction_id, s.platform, n.user_id, n.version, n.app_code, n.app_name, n.currency
  FROM (SELECT * REPLACE (lower(platform) AS platform,
                          CASE WHEN currency = 'unknown' THEN 'USD' ELSE currency END AS currency)
        FROM purchase_log WHERE user_id IS NOT NULL AND order_transaction_id IS NOT NULL) n
  LEFT JOIN staged s ON n.user_id = s.user_id
  WHERE n.platform = ''
  UNION ALL
  SELECT datetime, game_basic_level, ip_country, order_amount_gross, order_payment_provider,
         order_transaction_id, platform, user_id, version, app_code, app_name, currency
  FROM (SELECT * REPLACE (lower(platform) AS platform,
                          CASE WHEN currency = 'unknown' THEN 'USD' ELSE currency END AS currency)
        FROM purchase_log WHERE user_id IS NOT NULL AND order_transaction_id IS NOT NULL)
  WHERE platform IS NULL OR platform <> '')
GROUP BY ALL
