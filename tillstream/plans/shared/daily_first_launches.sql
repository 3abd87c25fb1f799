SELECT *, log_date = min(log_date) OVER (PARTITION BY mid) AS is_new
FROM usable_launches
QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, msg_offset) = 1
