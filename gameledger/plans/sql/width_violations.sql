WITH cells AS (
  SELECT 'register_log' AS table_name, index, unnest([
    {'c': 'client_mobile_device', 'l': length(client_mobile_device), 'm': 64},
    {'c': 'client_mobile_os', 'l': length(client_mobile_os), 'm': 64},
    {'c': 'ip_country', 'l': length(rtrim(ip_country)), 'm': 2},
    {'c': 'platform', 'l': length(platform), 'm': 8},
    {'c': 'user_id', 'l': length(user_id), 'm': 64},
    {'c': 'version', 'l': length(version), 'm': 32},
    {'c': 'app_code', 'l': length(app_code), 'm': 10},
    {'c': 'app_name', 'l': length(app_name), 'm': 64}]) AS cell
  FROM register_log
  UNION ALL
  SELECT 'purchase_log', index, unnest([
    {'c': 'ip_country', 'l': length(rtrim(ip_country)), 'm': 2},
    {'c': 'order_payment_provider', 'l': length(order_payment_provider), 'm': 16},
    {'c': 'order_transaction_id', 'l': length(order_transaction_id), 'm': 255},
    {'c': 'platform', 'l': length(platform), 'm': 8},
    {'c': 'user_id', 'l': length(user_id), 'm': 64},
    {'c': 'version', 'l': length(version), 'm': 32},
    {'c': 'app_code', 'l': length(app_code), 'm': 10},
    {'c': 'app_name', 'l': length(app_name), 'm': 64},
    {'c': 'currency', 'l': length(currency), 'm': 10}])
  FROM purchase_log)
SELECT table_name, index, cell.c AS column_name, CAST(cell.l AS INTEGER) AS value_length,
       CAST(cell.m AS INTEGER) AS max_length
FROM cells WHERE cell.l > cell.m
