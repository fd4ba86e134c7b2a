SELECT CAST(datetime AS DATE) AS purchase_date,
       count(*) AS transactions,
       count(DISTINCT user_id) AS payers,
       sum(order_amount_gross_dollar) AS revenue,
       count(*) FILTER (WHERE order_amount_gross_dollar IS NULL) AS unpriced
FROM payment_fact
WHERE datetime IS NOT NULL
GROUP BY 1
