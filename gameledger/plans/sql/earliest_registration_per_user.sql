WITH timed AS (
  SELECT * FROM register_log WHERE user_id IS NOT NULL AND datetime IS NOT NULL),
firsts AS (SELECT user_id, min(datetime) AS first_datetime FROM timed GROUP BY 1)
SELECT f.user_id, f.first_datetime, count(*) AS rows_at_first
FROM firsts f JOIN timed r ON r.user_id = f.user_id AND r.datetime = f.first_datetime
GROUP BY 1, 2
