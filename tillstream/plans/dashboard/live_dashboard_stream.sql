WITH counted AS (
    SELECT log_date AS day, log_hour::INT AS hour, true AS is_launch, ts = min(ts) OVER (PARTITION BY mid) AS is_new,
           NULL::DECIMAL(18, 2) AS amount
    FROM topic_first_launches
    UNION ALL
    SELECT (doc ->> 'create_time')[1:10], (doc ->> 'create_time')[12:13]::INT, false, false,
           (doc ->> 'total_amount')::DECIMAL(18, 2)
    FROM latest_messages
    WHERE topic = 'order'
)
SELECT day, hour, count(*) FILTER (is_launch) AS first_launches, count(*) FILTER (is_new) AS new_devices,
       count(amount) AS order_count, coalesce(sum(amount), 0)::DOUBLE AS gmv
FROM counted
GROUP BY ALL
