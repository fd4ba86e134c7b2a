WITH j AS (
  SELECT lower(trim(u.platform)) AS registration_platform, lower(trim(t.platform)) AS purchase_platform,
         u.user_id, t.order_amount_gross_dollar
  FROM player_dim u JOIN payment_fact t ON u.user_id = t.user_id)
SELECT registration_platform, purchase_platform, count(*) AS transactions, count(DISTINCT user_id) AS users,
       coalesce(sum(order_amount_gross_dollar), 0) AS revenue
FROM j
WHERE registration_platform IS NULL OR purchase_platform IS NULL OR registration_platform <> purchase_platform
GROUP BY 1, 2
