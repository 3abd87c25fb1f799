SELECT seq, row_pos,
       CASE table_name WHEN 'order_info' THEN 'order' WHEN 'order_detail' THEN 'order_line' ELSE 'user' END AS topic,
       id AS record_id, len(json_keys(doc))::INT AS field_count, doc::VARCHAR AS message
FROM shop_changes
WHERE (table_name IN ('order_info', 'order_detail', 'user_info') AND event_type = 'INSERT')
   OR (table_name = 'user_info' AND event_type = 'UPDATE')
