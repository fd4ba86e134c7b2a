SELECT datetime, game_basic_level, ip_country, gross AS order_amount_gross,
       CASE WHEN gross IS NULL OR rate_cents IS NULL THEN NULL
            ELSE CAST(sign(gross_cents) * ((2 * abs(gross_cents) * 100 + rate_cents) // (2 * rate_cents))
                      AS DECIMAL(38,0)) * 0.01 END AS order_amount_gross_dollar,
       order_payment_provider, order_transaction_id, platform, user_id, version, app_code, app_name, currency
FROM (
  SELECT m.*, g.gross, CAST(g.gross * 100 AS HUGEINT) AS gross_cents,
         CAST(round(CAST(printf('%.14e', r.rate) AS DECIMAL(38,12)), 2) * 100 AS HUGEINT) AS rate_cents
  FROM merged m
  CROSS JOIN LATERAL (SELECT CAST(round(CAST(printf('%.14e', m.amount) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS gross) g
  LEFT JOIN daily_rates r ON r.currency = m.currency AND r.rate_date = CAST(m.datetime AS DATE))
