SELECT *,
       TRY_CAST(total_amount AS DECIMAL(18, 2)) AS amount,
       create_time[1:10] AS create_date,
       hour(TRY_CAST(create_time AS TIMESTAMP))::VARCHAR AS create_hour,
       epoch_ms(TRY_CAST(create_time AS TIMESTAMP) - INTERVAL 8 HOUR) AS create_ts
FROM order_info
WHERE id IS NOT NULL
  AND strftime(TRY_CAST(create_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = create_time
  AND regexp_full_match(total_amount, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
