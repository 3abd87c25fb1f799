SELECT 'staff' AS kind, index_name, doc_type, doc_id, empid, name, gender, hobby, balance, age FROM staff_docs
UNION ALL BY NAME
SELECT 'sale' AS kind, 'sale_detail_' || dt AS index_name, '_doc' AS doc_type, order_detail_id AS doc_id,
       order_detail_id, order_id, order_status, create_time, user_id, sku_id, user_gender, user_age, user_level,
       sku_price, sku_name, dt
FROM current_sales
