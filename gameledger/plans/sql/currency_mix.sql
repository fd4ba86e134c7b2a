SELECT currency,
       count(*) AS transactions,
       sum(order_amount_gross) AS local_amount,
       sum(order_amount_gross_dollar) AS revenue,
       count(order_amount_gross_dollar) AS priced,
       ((2 * count(order_amount_gross_dollar) * 10000 + count(*)) // (2 * count(*))) * 0.0001 AS priced_share
FROM payment_fact
GROUP BY currency
