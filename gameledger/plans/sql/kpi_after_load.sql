-- uses: rate_candidates, daily_rates, staged, merged, priced, new_user_rows, new_tx_rows, kpis_after_load
SELECT * FROM kpis_after_load
