SELECT create_date, create_hour, count(*) AS order_count, sum(amount)::DOUBLE AS gmv FROM current_orders GROUP BY ALL
