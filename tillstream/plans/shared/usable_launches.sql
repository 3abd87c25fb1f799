SELECT *,
       strftime(epoch_ms(ts) + INTERVAL 8 HOUR, '%Y-%m-%d') AS log_date,
       strftime(epoch_ms(ts) + INTERVAL 8 HOUR, '%H') AS log_hour
FROM startup_logs
WHERE mid IS NOT NULL AND ts IS NOT NULL
