-- uses: rate_candidates, daily_rates, purchase_span, fx_rates, staged, merged, priced
SELECT currency,
       CASE WHEN datetime IS NULL THEN 'no_time'
            WHEN order_amount_gross IS NULL THEN 'no_amount'
            WHEN currency IS NULL OR currency NOT IN (SELECT currency FROM fx_rates) THEN 'unknown_currency'
            ELSE 'no_rate_that_day' END AS reason,
       count(*) AS transactions, sum(order_amount_gross) AS local_amount
FROM priced
WHERE order_amount_gross_dollar IS NULL
GROUP BY 1, 2
