WITH newest AS (
    SELECT id, event_type = 'DELETE' AS deleted, if(deleted, NULL, doc ->> 'order_status') AS order_status,
           if(deleted, 0, coalesce(amount, 0)) AS amount_now
    FROM shop_changes
    WHERE table_name = 'order_info'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) = 1
)
SELECT created::DATE::VARCHAR AS create_date, deleted, order_status, count(*) AS order_count,
       sum(amount)::DOUBLE AS booked_gmv, sum(amount_now)::DOUBLE AS current_gmv
FROM last_bookings JOIN newest USING (id)
GROUP BY ALL
