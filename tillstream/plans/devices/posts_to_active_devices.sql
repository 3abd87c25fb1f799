WITH firsts AS (
    SELECT log_date, mid, min(ts) AS first_ts, log_date = min(log_date) OVER (PARTITION BY mid) AS is_new
    FROM readable_posts
    WHERE topic = 'startup' AND mid IS NOT NULL
    GROUP BY log_date, mid
)
SELECT log_date, strftime(epoch_ms(first_ts) + INTERVAL 8 HOUR, '%H') AS log_hour,
       count(*) AS devices, count(*) FILTER (is_new) AS new_devices
FROM firsts
GROUP BY ALL
