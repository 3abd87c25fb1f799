WITH compared AS (
    SELECT order_detail_id, dt, user_id, if(earlier.id IS NULL, 'was_unknown', 'changed') AS reason,
           earlier.gender AS old_gender, earlier.user_level AS old_level,
           coalesce(trunc((dt::DATE - born) / 365), 0)::INT AS old_age,
           user_gender AS new_gender, sale.user_level AS new_level, user_age AS new_age
    FROM current_sales sale
    LEFT JOIN user_versions earlier ON id = user_id AND arrived_at <= greatest(line_arrived_at, order_arrived_at)
    QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY msg_offset DESC) = 1
)
SELECT * FROM compared
WHERE old_gender IS DISTINCT FROM new_gender OR old_level IS DISTINCT FROM new_level OR old_age != new_age
