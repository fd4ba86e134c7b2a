-- uses: rate_candidates, daily_rates, staged, merged, priced, new_user_rows, new_tx_rows
SELECT 'users' AS table_name, coalesce(reason, 'appended') AS outcome, count(*) AS rows
FROM new_user_rows GROUP BY 1, 2
UNION ALL
SELECT 'transactions', coalesce(reason, 'appended'), count(*)
FROM new_tx_rows GROUP BY 1, 2
