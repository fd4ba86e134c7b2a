WITH daily AS (
  SELECT user_id, CAST(datetime AS DATE) AS purchase_date, sum(order_amount_gross_dollar) AS rev
  FROM payment_fact WHERE datetime IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2),
firsts AS (SELECT user_id, min(purchase_date) AS first_day FROM daily GROUP BY 1)
SELECT d.purchase_date,
       count(*) FILTER (WHERE d.purchase_date = f.first_day) AS new_payers,
       coalesce(sum(d.rev) FILTER (WHERE d.purchase_date = f.first_day), 0) AS new_payer_revenue,
       count(*) FILTER (WHERE d.purchase_date <> f.first_day) AS returning_payers,
       coalesce(sum(d.rev) FILTER (WHERE d.purchase_date <> f.first_day), 0) AS returning_payer_revenue
FROM daily d JOIN firsts f ON d.user_id = f.user_id
GROUP BY 1
