SELECT r.rate_date, r.currency, r.rate
FROM daily_rates r, purchase_span s
WHERE r.rate_date BETWEEN s.first_day AND s.last_day
