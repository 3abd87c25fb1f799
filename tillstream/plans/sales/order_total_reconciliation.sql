WITH compared AS (
    SELECT coalesce(o.id, l.order_id) AS order_id, amount, count(l.id) AS line_count, count(units) AS priced_lines,
           sum(price * units) AS line_sum
    FROM current_orders o FULL JOIN current_lines l ON l.order_id = o.id
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN amount IS NULL THEN 'no_order'
            WHEN line_count = 0 THEN 'no_lines'
            WHEN priced_lines < line_count THEN 'bad_units'
            WHEN amount != line_sum THEN 'mismatch' END AS status,
       amount::DOUBLE AS total_amount, line_count, line_sum::DOUBLE AS line_total,
       (amount - line_sum)::DOUBLE AS difference
FROM compared
WHERE status IS NOT NULL
