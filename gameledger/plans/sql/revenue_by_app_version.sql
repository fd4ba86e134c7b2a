SELECT app_name, version,
       count(*) AS transactions,
       count(DISTINCT user_id) AS payers,
       coalesce(sum(order_amount_gross_dollar), 0) AS revenue
FROM payment_fact
GROUP BY 1, 2
