SELECT rate_date, currency, rate
FROM (
  SELECT *, row_number() OVER (PARTITION BY rate_date, currency
                               ORDER BY requested_at DESC, response_id DESC) AS newest
  FROM rate_candidates)
WHERE newest = 1
