SELECT log_date, log_hour, count(*) AS devices, count(*) FILTER (is_new) AS new_devices
FROM daily_first_launches
GROUP BY ALL
