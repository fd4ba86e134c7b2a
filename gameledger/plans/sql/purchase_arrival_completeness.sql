-- uses: parsed_lines, checked_lines
WITH first_day AS (
  SELECT CAST(datetime AS DATE) AS purchase_date, order_transaction_id,
         min(TRY_CAST(split_part(file_name, '/', 2) AS DATE)) AS arrived
  FROM checked_lines
  WHERE log = 'log_monetization_transaction' AND NOT blank AND (reason IS NULL OR reason = 'width')
    AND datetime IS NOT NULL AND order_transaction_id IS NOT NULL
    AND regexp_matches(file_name, '^[^/]*/\d{4}-\d{2}-\d{2}/') AND TRY_CAST(split_part(file_name, '/', 2) AS DATE) IS NOT NULL
  GROUP BY 1, 2),
delays AS (
  SELECT purchase_date, CAST(arrived - purchase_date AS INTEGER) AS delay_days, count(*) AS transactions
  FROM first_day GROUP BY 1, 2)
SELECT purchase_date, delay_days, transactions,
       sum(transactions) OVER (PARTITION BY purchase_date ORDER BY delay_days) AS arrived_so_far,
       sum(transactions) OVER (PARTITION BY purchase_date ORDER BY delay_days)
         / sum(transactions) OVER (PARTITION BY purchase_date) AS share_so_far
FROM delays
