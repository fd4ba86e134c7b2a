SELECT CAST(10 * floor((game_basic_level - 1) / 10.0) + 1 AS INTEGER) AS band_start,
       count(*) AS transactions,
       count(DISTINCT user_id) AS payers,
       coalesce(sum(order_amount_gross_dollar), 0) AS revenue
FROM payment_fact
GROUP BY 1
