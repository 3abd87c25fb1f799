SELECT * FROM shop_changes
WHERE is_booking
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) = 1
