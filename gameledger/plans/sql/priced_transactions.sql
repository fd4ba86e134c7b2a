-- uses: rate_candidates, daily_rates, staged, merged, priced
SELECT * FROM priced
