SELECT id, doc ->> 'province_id' AS province_id, doc ->> 'consignee' AS consignee,
       doc ->> 'order_comment' AS order_comment,
       regexp_replace(doc ->> 'consignee_tel', '(\w{3})\w*(\w{4})', '\1****\2', 'g') AS consignee_tel,
       doc ->> 'order_status' AS order_status, doc ->> 'payment_way' AS payment_way, doc ->> 'user_id' AS user_id,
       doc ->> 'img_url' AS img_url, (doc ->> 'total_amount')::DOUBLE AS total_amount,
       doc ->> 'expire_time' AS expire_time, doc ->> 'delivery_address' AS delivery_address,
       doc ->> 'create_time' AS create_time, doc ->> 'operate_time' AS operate_time,
       doc ->> 'tracking_no' AS tracking_no, doc ->> 'parent_order_id' AS parent_order_id,
       doc ->> 'out_trade_no' AS out_trade_no, doc ->> 'trade_body' AS trade_body,
       create_time[1:10] AS create_date, hour(create_time::TIMESTAMP)::VARCHAR AS create_hour
FROM latest_messages
WHERE topic = 'order'
