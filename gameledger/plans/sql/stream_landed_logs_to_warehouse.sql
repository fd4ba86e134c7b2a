-- uses: parsed_lines, checked_lines, landed_registrations as register_log, landed_purchases as purchase_log, rate_candidates, daily_rates, staged, merged, priced, new_user_rows, new_tx_rows
SELECT * FROM payment_fact
UNION ALL
SELECT datetime, game_basic_level, ip_country, order_amount_gross, order_amount_gross_dollar, order_payment_provider,
       order_transaction_id, platform, user_id, version, app_code, app_name, currency
FROM new_tx_rows WHERE reason IS NULL
