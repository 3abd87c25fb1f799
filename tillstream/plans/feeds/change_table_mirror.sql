SELECT table_name, id, seq, event_type, image, count(*) OVER (PARTITION BY table_name, id) AS change_count
FROM shop_changes
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY seq DESC, row_pos DESC) = 1
    AND event_type != 'DELETE'
