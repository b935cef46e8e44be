SELECT delivery_id, ts, hour_slot, user_lo, user_hi FROM pairs
