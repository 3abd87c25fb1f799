SELECT mid, log_date, log_hour, uid, area, os, ch, vs, ts FROM daily_first_launches WHERE is_new
