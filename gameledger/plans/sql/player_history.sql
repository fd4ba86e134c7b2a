WITH moments AS (
  SELECT user_id, datetime, client_mobile_device, client_mobile_os, ip_country, lower(platform) AS platform,
         version, app_code, app_name
  FROM register_log
  WHERE user_id IS NOT NULL AND datetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, datetime ORDER BY "index" DESC) = 1),
packed AS (
  SELECT *, {'a': client_mobile_device, 'b': client_mobile_os, 'c': ip_country, 'd': platform, 'e': version,
             'f': app_code, 'g': app_name} AS details
  FROM moments),
starts AS (
  SELECT * FROM packed
  QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY user_id ORDER BY datetime)),
periods AS (
  SELECT *, datetime AS valid_from, lead(datetime) OVER w AS valid_to, row_number() OVER w AS nth
  FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY datetime))
SELECT p.user_id, p.valid_from, p.valid_to, p.client_mobile_device, p.client_mobile_os, p.ip_country, p.platform,
       p.version, p.app_code, p.app_name, count(f.datetime) AS transactions,
       coalesce(sum(f.order_amount_gross_dollar), 0) AS revenue
FROM periods p
LEFT JOIN payment_fact f
  ON f.user_id = p.user_id AND f.datetime IS NOT NULL AND (f.datetime >= p.valid_from OR p.nth = 1)
 AND (f.datetime < p.valid_to OR p.valid_to IS NULL)
GROUP BY ALL
