SELECT created::DATE::VARCHAR AS create_date, hour(created)::VARCHAR AS create_hour,
       count(*) AS order_count, sum(amount)::DOUBLE AS gmv
FROM last_bookings
GROUP BY ALL
