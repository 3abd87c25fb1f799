SELECT DISTINCT 'order' AS side, msg_offset, id AS order_id, NULL::VARCHAR AS line_id,
       make_timestamp(epoch_us(o.arrived_at)) AS arrived_at
FROM usable_orders o
ANTI JOIN usable_lines l ON l.order_id = o.id AND abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) <= 300000000
UNION
SELECT 'line', msg_offset, order_id, id, make_timestamp(epoch_us(l.arrived_at))
FROM usable_lines l
ANTI JOIN usable_orders o ON l.order_id = o.id AND abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) <= 300000000
