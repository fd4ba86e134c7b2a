-- uses: rate_candidates, daily_rates, staged, merged, priced, new_user_rows, new_tx_rows
SELECT table_name, reason, count(*) AS rows_set_aside, any_value(new_rows) AS new_rows,
       count(*) / any_value(new_rows) AS share
FROM (
  SELECT 'player_dim' AS table_name, reason, count(*) OVER () AS new_rows FROM new_user_rows
  UNION ALL
  SELECT 'payment_fact', reason, count(*) OVER () FROM new_tx_rows)
WHERE reason IS NOT NULL
GROUP BY 1, 2
