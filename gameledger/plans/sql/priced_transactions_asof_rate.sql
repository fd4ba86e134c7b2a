-- uses: rate_candidates, daily_rates, staged, merged, priced_asof
SELECT * FROM priced_asof
