SELECT u.ip_country AS registration_country, t.ip_country AS purchase_country,
       count(*) AS transactions, count(DISTINCT u.user_id) AS users,
       coalesce(sum(t.order_amount_gross_dollar), 0) AS revenue
FROM player_dim u JOIN payment_fact t ON u.user_id = t.user_id
WHERE u.ip_country IS DISTINCT FROM t.ip_country
GROUP BY 1, 2
