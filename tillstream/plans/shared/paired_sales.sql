WITH messages AS (
    SELECT *, doc ->> if(topic = 'order', 'id', 'order_id') AS order_id FROM checked_messages WHERE reason IS NULL
), buyers AS (
    SELECT id, doc, TRY_CAST(regexp_extract(doc ->> 'birthday', '^\d{4}-\d\d-\d\d$') AS DATE) AS born
    FROM latest_messages
    WHERE topic = 'user'
)
SELECT l.doc ->> 'id' AS order_detail_id, l.order_id, o.doc ->> 'order_status' AS order_status,
       o.doc ->> 'create_time' AS create_time, o.doc ->> 'user_id' AS user_id, l.doc ->> 'sku_id' AS sku_id,
       u.doc ->> 'gender' AS user_gender, coalesce(trunc((create_time::DATE - born) / 365), 0)::INT AS user_age,
       u.doc ->> 'user_level' AS user_level, (l.doc ->> 'order_price')::DOUBLE AS sku_price,
       l.doc ->> 'sku_name' AS sku_name, create_time[1:10] AS dt
FROM messages l
JOIN messages o ON o.order_id = l.order_id AND abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) <= 300000000
LEFT JOIN buyers u ON u.id = (o.doc ->> 'user_id')
WHERE l.topic = 'order_line' AND o.topic = 'order'
QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY l.msg_offset DESC, o.msg_offset DESC) = 1
