WITH launches AS (
    SELECT * FROM usable_launches QUALIFY row_number() OVER (PARTITION BY uid, ts ORDER BY msg_offset DESC) = 1
)
SELECT create_date, ts IS NOT NULL AS attributed, ch, os, count(*) AS order_count, sum(amount)::DOUBLE AS gmv
FROM current_orders ASOF LEFT JOIN launches ON user_id = uid AND create_ts >= ts
GROUP BY ALL
