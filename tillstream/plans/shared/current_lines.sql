SELECT * FROM usable_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) = 1
