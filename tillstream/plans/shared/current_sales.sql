SELECT l.id AS order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
       u.gender AS user_gender,
       coalesce(trunc((o.create_date::DATE - u.born) / 365), 0)::INT AS user_age,
       u.user_level, l.price::DOUBLE AS sku_price, l.sku_name, o.create_date AS dt,
       l.price, l.units, o.create_ts, l.arrived_at AS line_arrived_at, o.arrived_at AS order_arrived_at
FROM current_lines l
JOIN current_orders o ON o.id = l.order_id
LEFT JOIN current_users u ON u.id = o.user_id
