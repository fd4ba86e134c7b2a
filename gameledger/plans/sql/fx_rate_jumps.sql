-- uses: rate_candidates, daily_rates, purchase_span, fx_rates
SELECT r.currency, r.rate_date, p.rate AS prev_rate, r.rate,
       CASE WHEN p.rate = 0 THEN NULL ELSE r.rate / p.rate - 1 END AS change
FROM fx_rates r JOIN fx_rates p ON p.currency = r.currency AND p.rate_date = r.rate_date - 1
WHERE p.rate = 0 OR abs(r.rate / p.rate - 1) > 0.05
