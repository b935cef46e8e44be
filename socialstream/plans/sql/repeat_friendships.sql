SELECT user_lo, user_hi, count(*) AS lines, min(ts) AS first_ts, max(ts) AS last_ts
FROM pairs GROUP BY 1, 2 HAVING count(*) >= 2
