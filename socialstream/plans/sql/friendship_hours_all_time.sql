SELECT hour_slot, count(DISTINCT (user_lo, user_hi)) AS friendships FROM pairs GROUP BY 1
