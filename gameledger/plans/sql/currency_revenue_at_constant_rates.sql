-- uses: rate_candidates, daily_rates, purchase_span, fx_rates
WITH fixed AS (
  SELECT currency, CAST(round(CAST(printf('%.14e', rate) AS DECIMAL(38,12)), 2) * 100 AS HUGEINT) AS rate_cents
  FROM fx_rates WHERE rate_date = (SELECT max(rate_date) FROM fx_rates)),
lines AS (
  SELECT CAST(date_trunc('month', t.datetime) AS DATE) AS month, t.currency, t.order_amount_gross_dollar,
         CASE WHEN t.order_amount_gross IS NULL OR f.rate_cents IS NULL THEN NULL
              ELSE CAST(sign(CAST(t.order_amount_gross * 100 AS HUGEINT))
                        * ((2 * abs(CAST(t.order_amount_gross * 100 AS HUGEINT)) * 100 + f.rate_cents) // (2 * f.rate_cents))
                        AS DECIMAL(38,0)) * 0.01 END AS constant
  FROM payment_fact t LEFT JOIN fixed f ON t.currency = f.currency
  WHERE t.datetime IS NOT NULL)
SELECT month, currency, count(*) AS transactions, sum(order_amount_gross_dollar) AS revenue,
       sum(constant) AS revenue_at_constant_rates,
       count(*) FILTER (WHERE constant IS NULL) AS unpriced_at_constant
FROM lines GROUP BY 1, 2
