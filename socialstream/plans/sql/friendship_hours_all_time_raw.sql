SELECT hour_slot, count(*) AS friendships FROM pairs GROUP BY 1
