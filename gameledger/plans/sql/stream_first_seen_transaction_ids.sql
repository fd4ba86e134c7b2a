SELECT * FROM purchase_log
WHERE order_transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_transaction_id ORDER BY index) = 1
