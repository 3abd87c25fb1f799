SELECT o.msg_offset, floor(epoch_us(o.arrived_at) / 5e6)::BIGINT * 5000 AS batch_start, o.id AS order_id, o.user_id,
       o.create_date AS dt, u.msg_offset AS user_offset, u.gender AS user_gender,
       coalesce(trunc((o.create_date::DATE - u.born) / 365), 0)::INT AS user_age, u.user_level
FROM usable_orders o
LEFT JOIN user_versions u
  ON u.id = o.user_id AND floor(epoch_us(u.arrived_at) / 5e6) <= floor(epoch_us(o.arrived_at) / 5e6)
QUALIFY row_number() OVER (PARTITION BY o.msg_offset ORDER BY u.msg_offset DESC) = 1
