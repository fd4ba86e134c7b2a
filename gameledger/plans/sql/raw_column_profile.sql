WITH cells AS (
  SELECT 'register_log' AS table_name, unnest([
    {'c': 'client_mobile_device', 'v': client_mobile_device, 't': true},
    {'c': 'client_mobile_os', 'v': client_mobile_os, 't': true},
    {'c': 'datetime', 'v': strftime(datetime, '%Y-%m-%d %H:%M:%S.%f'), 't': false},
    {'c': 'ip_country', 'v': ip_country, 't': true},
    {'c': 'platform', 'v': platform, 't': true},
    {'c': 'user_id', 'v': user_id, 't': true},
    {'c': 'version', 'v': version, 't': true},
    {'c': 'app_code', 'v': app_code, 't': true},
    {'c': 'app_name', 'v': app_name, 't': true}]) AS cell
  FROM register_log
  UNION ALL
  SELECT 'purchase_log', unnest([
    {'c': 'datetime', 'v': strftime(datetime, '%Y-%m-%d %H:%M:%S.%f'), 't': false},
    {'c': 'game_basic_level', 'v': CAST(game_basic_level AS VARCHAR), 't': false},
    {'c': 'ip_country', 'v': ip_country, 't': true},
    {'c': 'order_amount_gross', 'v': CAST(order_amount_gross AS VARCHAR), 't': false},
    {'c': 'order_payment_provider', 'v': order_payment_provider, 't': true},
    {'c': 'order_transaction_id', 'v': order_transaction_id, 't': true},
    {'c': 'platform', 'v': platform, 't': true},
    {'c': 'user_id', 'v': user_id, 't': true},
    {'c': 'version', 'v': version, 't': true},
    {'c': 'app_code', 'v': app_code, 't': true},
    {'c': 'app_name', 'v': app_name, 't': true},
    {'c': 'currency', 'v': currency, 't': true}])
  FROM purchase_log)
SELECT table_name, cell.c AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE cell.v IS NULL) AS nulls,
       count(*) FILTER (WHERE cell.t AND cell.v = '') AS empties,
       count(DISTINCT cell.v) AS distinct_values,
       CAST(max(CASE WHEN cell.t THEN length(cell.v) END) AS INTEGER) AS max_length
FROM cells GROUP BY 1, 2
