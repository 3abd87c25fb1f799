SELECT id, doc ->> 'login_name' AS login_name, doc ->> 'user_level' AS user_level,
       doc ->> 'birthday' AS birthday, doc ->> 'gender' AS gender
FROM latest_messages
WHERE topic = 'user'
