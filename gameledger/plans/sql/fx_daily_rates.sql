-- uses: rate_candidates, daily_rates, purchase_span, fx_rates
SELECT rate_date, currency, rate FROM fx_rates
