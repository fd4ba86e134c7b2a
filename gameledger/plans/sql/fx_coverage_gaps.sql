-- uses: rate_candidates, daily_rates, purchase_span, fx_rates
SELECT c.currency, CAST(d.day AS DATE) AS rate_date
FROM (SELECT DISTINCT currency FROM fx_rates) c,
     (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day FROM purchase_span) d
WHERE NOT EXISTS (SELECT 1 FROM fx_rates r WHERE r.currency = c.currency AND r.rate_date = CAST(d.day AS DATE))
