WITH p AS (
  SELECT response_id, status, start_date, end_date,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(json_extract(body, '$.rates')) = 'OBJECT'
              THEN json_extract(body, '$.rates') END AS rates
  FROM rate_payloads),
days AS (
  SELECT response_id, day_key, CAST(try_strptime(day_key, '%Y-%m-%d') AS DATE) AS d,
         json_extract(rates, '$."' || day_key || '"') AS day_obj
  FROM (SELECT response_id, rates, unnest(json_keys(rates)) AS day_key FROM p WHERE rates IS NOT NULL)),
pairs AS (
  SELECT response_id, count(*) AS pairs FROM (
    SELECT response_id, json_extract(day_obj, '$."' || cur || '"') AS v
    FROM (SELECT response_id, day_obj, unnest(json_keys(day_obj)) AS cur FROM days
          WHERE json_type(day_obj) = 'OBJECT'))
  WHERE json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') GROUP BY 1),
agg AS (
  SELECT p.response_id, count(days.day_key) AS days, min(days.d) AS first_day, max(days.d) AS last_day,
         coalesce(bool_and(days.d IS NOT NULL AND days.d BETWEEN p.start_date AND p.end_date) FILTER (WHERE days.day_key IS NOT NULL), true) AS in_range
  FROM p LEFT JOIN days ON p.response_id = days.response_id GROUP BY 1)
SELECT p.response_id, p.status, p.rates IS NOT NULL AS usable, a.days, coalesce(pr.pairs, 0) AS pairs,
       a.first_day, a.last_day, a.in_range
FROM p JOIN agg a ON p.response_id = a.response_id LEFT JOIN pairs pr ON p.response_id = pr.response_id
