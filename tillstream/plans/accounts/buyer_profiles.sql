SELECT u.id AS user_id, user_level, gender,
       (SELECT count(DISTINCT mid) FROM usable_launches WHERE uid = u.id) AS devices,
       (SELECT count(DISTINCT log_date) FROM usable_launches WHERE uid = u.id) AS active_days,
       (SELECT count(DISTINCT e.msg_offset) FROM usable_events e WHERE uid = u.id AND evid = 'coupon') AS coupon_claims,
       (SELECT count(*) FROM current_orders o WHERE o.user_id = u.id) AS order_count,
       (SELECT coalesce(sum(amount), 0)::DOUBLE FROM current_orders o WHERE o.user_id = u.id) AS gmv,
       (SELECT max(create_date) FROM current_orders o WHERE o.user_id = u.id) AS last_order_date
FROM current_users u
