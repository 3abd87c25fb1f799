SELECT batch_start, order_id, order_offset, line_offset, line_id,
       CASE WHEN line_id IS NULL THEN 'order_only'
            WHEN order_offset IS NULL THEN 'line_only'
            ELSE 'matched' END AS status
FROM (
    SELECT DISTINCT floor(epoch_us(arrived_at) / 5000000)::BIGINT * 5000 AS batch_start, id AS order_id,
           msg_offset AS order_offset
    FROM usable_orders
) FULL JOIN (
    SELECT DISTINCT floor(epoch_us(arrived_at) / 5000000)::BIGINT * 5000 AS batch_start, order_id,
           msg_offset AS line_offset, id AS line_id
    FROM usable_lines
) USING (batch_start, order_id)
