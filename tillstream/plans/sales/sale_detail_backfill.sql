SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, user_gender, user_age, user_level,
       sku_price, sku_name, dt,
       abs(epoch_us(line_arrived_at) - epoch_us(order_arrived_at)) > 300000000 AS beyond_limit
FROM current_sales
