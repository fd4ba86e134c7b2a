SELECT CAST(u.datetime AS DATE) AS register_date,
       sum(t.order_amount_gross_dollar) AS revenue_usd
FROM player_dim u LEFT JOIN payment_fact t ON u.user_id = t.user_id
WHERE u.datetime >= TIMESTAMP '2020-05-01 00:00:00' AND u.datetime < TIMESTAMP '2020-06-01 00:00:00'
GROUP BY 1
ORDER BY 1
