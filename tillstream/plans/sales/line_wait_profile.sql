WITH waits AS (
    SELECT l.id, (epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) / 1e6 AS wait_s,
           unnest([5, 30, 60, 300, 600, 3600]) AS limit_s
    FROM current_lines l LEFT JOIN current_orders o ON o.id = l.order_id
)
SELECT limit_s, count(id) FILTER (abs(wait_s) <= limit_s) AS paired,
       count(id) FILTER (wait_s < -limit_s) AS line_too_early, count(id) FILTER (wait_s > limit_s) AS line_too_late,
       count(id) - count(wait_s) AS no_order, paired / nullif(count(id), 0) AS paired_share
FROM unnest([5, 30, 60, 300, 600, 3600]) AS limits(limit_s) LEFT JOIN waits USING (limit_s)
GROUP BY limit_s
