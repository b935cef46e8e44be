SELECT DISTINCT time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') AS window_start, hour_slot, user_lo, user_hi FROM pairs
