SELECT response_id, requested_at, rate_date, currency, CAST(v AS DOUBLE) AS rate
FROM (
  SELECT response_id, requested_at,
         CAST(try_strptime(day_key, '%Y-%m-%d') AS DATE) AS rate_date,
         day_key, cur AS currency,
         json_extract(day_obj, '$."' || cur || '"') AS v
  FROM (
    SELECT response_id, requested_at, day_key, day_obj, unnest(json_keys(day_obj)) AS cur
    FROM (
      SELECT response_id, requested_at, day_key,
             json_extract(rates, '$."' || day_key || '"') AS day_obj
      FROM (
        SELECT response_id, requested_at, rates, unnest(json_keys(rates)) AS day_key
        FROM (
          SELECT response_id, requested_at, json_extract(body, '$.rates') AS rates
          FROM rate_payloads
          WHERE status = 200 AND json_valid(body)
            AND json_type(json_extract(body, '$.rates')) = 'OBJECT')))
    WHERE json_type(day_obj) = 'OBJECT'))
WHERE regexp_matches(day_key, '^\d{4}-\d{2}-\d{2}$') AND rate_date IS NOT NULL
  AND json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
