SELECT topic, doc ->> 'id' AS id, doc
FROM checked_messages
WHERE topic IN ('order', 'user') AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY msg_offset DESC) = 1
