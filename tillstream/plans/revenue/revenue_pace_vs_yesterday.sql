WITH hours AS (
    SELECT create_date, hour, sum(if(create_hour::INT = hour, amount, 0))::DOUBLE AS gmv,
           sum(if(create_hour::INT <= hour, amount, 0))::DOUBLE AS running_gmv
    FROM (SELECT create_date, create_hour, amount, unnest(range(24))::INT AS hour FROM current_orders)
    GROUP BY ALL
)
SELECT today.*, yesterday.running_gmv AS yesterday_running_gmv,
       today.running_gmv / nullif(yesterday.running_gmv, 0) AS pace
FROM hours today
LEFT JOIN hours yesterday ON yesterday.hour = today.hour AND yesterday.create_date::DATE = today.create_date::DATE - 1
