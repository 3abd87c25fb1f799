SELECT DISTINCT msg_offset, arrived_at, id, login_name, user_level, birthday, gender,
       if(strftime(TRY_CAST(birthday AS DATE), '%Y-%m-%d') = birthday, TRY_CAST(birthday AS DATE), NULL) AS born
FROM user_info
WHERE id IS NOT NULL
