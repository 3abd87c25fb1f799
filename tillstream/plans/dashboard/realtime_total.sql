WITH days AS (
    SELECT day, coalesce(devices, 0) AS devices, coalesce(new_devices, 0) AS new_devices, gmv
    FROM (
        SELECT log_date AS day, count(*) AS devices, count(*) FILTER (is_new) AS new_devices
        FROM daily_first_launches
        GROUP BY ALL
    ) FULL JOIN (SELECT create_date AS day, sum(amount)::DOUBLE AS gmv FROM current_orders GROUP BY ALL) USING (day)
)
SELECT day, 'dau' AS id, 1 AS position, 'Active devices' AS name, devices::DOUBLE AS value FROM days
UNION ALL SELECT day, 'new_mid', 2, 'New devices', new_devices FROM days
UNION ALL SELECT day, 'order_amount', 3, 'Order revenue', gmv FROM days
