WITH accounts AS (
    SELECT id, doc ->> 'gender' AS gender, event_type = 'DELETE' AS deleted
    FROM shop_changes
    WHERE table_name = 'user_info' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) = 1
), booked AS (
    SELECT o.id, a.deleted IS TRUE AS erased, if(a.deleted, NULL, o.doc) AS doc, if(a.deleted, NULL, a.gender) AS gender,
           strftime(o.created, '%Y-%m-%d') AS dt, o.amount
    FROM shop_changes o LEFT JOIN accounts a ON a.id = (o.doc ->> 'user_id')
    WHERE o.is_booking
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY o.seq DESC, o.row_pos DESC) = 1
), lines AS (
    SELECT id, doc ->> 'order_id' AS order_id, amount
    FROM shop_changes
    WHERE table_name = 'order_detail' AND event_type = 'INSERT'
      AND id IS NOT NULL AND order_id IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) = 1
)
SELECT 'order' AS kind, id, erased, doc ->> 'user_id' AS user_id, NULL::VARCHAR AS gender,
       doc ->> 'consignee' AS consignee, doc ->> 'delivery_address' AS delivery_address, dt, amount::DOUBLE AS amount
FROM booked
UNION ALL
SELECT 'sale', l.id, o.erased, o.doc ->> 'user_id', o.gender, NULL, NULL, o.dt, l.amount
FROM lines l JOIN booked o ON o.id = l.order_id
UNION ALL
SELECT 'user', id, false, id, gender, NULL, NULL, NULL, NULL FROM accounts WHERE NOT deleted
