SELECT CAST(isodow(datetime) AS INTEGER) AS weekday,
       CAST(hour(datetime) AS INTEGER) AS hour,
       count(*) AS transactions,
       coalesce(sum(order_amount_gross_dollar), 0) AS revenue
FROM payment_fact
WHERE datetime IS NOT NULL
GROUP BY 1, 2
