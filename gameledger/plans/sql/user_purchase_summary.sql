WITH t AS (
  SELECT user_id, count(*) AS n, sum(order_amount_gross_dollar) AS rev,
         min(datetime) AS f, max(datetime) AS l
  FROM payment_fact GROUP BY 1)
SELECT u.user_id, u.app_name, u.platform, u.ip_country,
       CAST(u.datetime AS DATE) AS register_date,
       coalesce(t.n, 0) AS transactions,
       coalesce(t.rev, 0) AS revenue,
       t.f AS first_purchase_at, t.l AS last_purchase_at
FROM player_dim u LEFT JOIN t ON u.user_id = t.user_id
