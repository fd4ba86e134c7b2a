WITH marked AS (
  SELECT index, order_transaction_id, datetime,
         max(datetime) OVER (ORDER BY index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM purchase_log)
SELECT index, order_transaction_id, datetime, high_water,
       CAST(floor(epoch_us(high_water - datetime) / 1000000) AS BIGINT) AS lateness_seconds
FROM marked
WHERE datetime IS NOT NULL AND high_water - datetime > INTERVAL 24 HOUR
