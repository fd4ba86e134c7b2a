-- uses: rate_candidates
SELECT rate_date, currency, count(*) AS responses, min(rate) AS min_rate, max(rate) AS max_rate,
       (SELECT c2.rate FROM rate_candidates c2
        WHERE c2.rate_date = c.rate_date AND c2.currency = c.currency
        ORDER BY c2.requested_at DESC, c2.response_id DESC LIMIT 1) AS kept_rate
FROM rate_candidates c
GROUP BY 1, 2
HAVING count(DISTINCT rate) >= 2
