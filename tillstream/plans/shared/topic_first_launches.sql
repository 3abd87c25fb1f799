SELECT doc ->> 'mid' AS mid, doc, ts,
       strftime(epoch_ms(ts) + INTERVAL 8 HOUR, '%Y-%m-%d') AS log_date,
       strftime(epoch_ms(ts) + INTERVAL 8 HOUR, '%H') AS log_hour
FROM checked_messages
WHERE topic = 'startup' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, msg_offset) = 1
