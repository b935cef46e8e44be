SELECT DISTINCT time_bucket(INTERVAL '7 days', ts, TIMESTAMP '1970-01-01') AS window_start, hour_slot, user_lo, user_hi FROM pairs
