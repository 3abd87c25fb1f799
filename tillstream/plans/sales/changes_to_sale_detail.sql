WITH buyers AS (
    SELECT id, doc, TRY_CAST(regexp_extract(doc ->> 'birthday', '^\d{4}-\d\d-\d\d$') AS DATE) AS born
    FROM shop_changes
    WHERE table_name = 'user_info' AND event_type != 'DELETE'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) = 1
)
SELECT l.id AS order_detail_id, o.id AS order_id, o.doc ->> 'order_status' AS order_status,
       o.doc ->> 'create_time' AS create_time, o.doc ->> 'user_id' AS user_id, l.doc ->> 'sku_id' AS sku_id,
       u.doc ->> 'gender' AS user_gender, coalesce(trunc((o.created::DATE - born) / 365), 0)::INT AS user_age,
       u.doc ->> 'user_level' AS user_level, l.amount::DOUBLE AS sku_price,
       l.doc ->> 'sku_name' AS sku_name, create_time[1:10] AS dt
FROM shop_changes l
JOIN shop_changes o ON o.id = (l.doc ->> 'order_id') AND abs(epoch_us(l.logged_at) - epoch_us(o.logged_at)) <= 300000000
LEFT JOIN buyers u ON u.id = (o.doc ->> 'user_id')
WHERE o.is_booking AND l.table_name = 'order_detail' AND l.event_type = 'INSERT'
  AND l.id IS NOT NULL AND l.amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.seq DESC, l.row_pos DESC, o.seq DESC, o.row_pos DESC) = 1
