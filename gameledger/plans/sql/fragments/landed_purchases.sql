SELECT line_id AS index, datetime, game_basic_level, ip_country, order_amount_gross, order_payment_provider,
       order_transaction_id, platform, user_id, version, app_code, app_name, currency
FROM checked_lines
WHERE log = 'log_monetization_transaction' AND NOT blank AND reason IS NULL
