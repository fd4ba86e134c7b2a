SELECT user_id, count(DISTINCT datetime) AS registrations, min(datetime) AS first_at,
       max(datetime) AS last_at,
       CAST(CAST(max(datetime) AS DATE) - CAST(min(datetime) AS DATE) AS INTEGER) AS days_span,
       count(DISTINCT ip_country) AS countries
FROM register_log
WHERE user_id IS NOT NULL AND datetime IS NOT NULL
GROUP BY user_id
HAVING count(DISTINCT datetime) >= 2
