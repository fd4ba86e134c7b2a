-- uses: parsed_lines, checked_lines, landed_registrations as register_log, landed_purchases as purchase_log, rate_candidates, daily_rates, staged, merged, priced, new_user_rows, new_tx_rows, kpis_after_load
SELECT * FROM kpis_after_load
