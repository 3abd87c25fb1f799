SELECT topic, msg_offset, reason, payload FROM checked_messages WHERE reason IS NOT NULL
