WITH compared AS (
    SELECT *, [login_name, user_level, birthday, gender] AS fields,
           fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY id ORDER BY msg_offset) AS starts
    FROM user_versions
), numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY msg_offset))::INT AS version FROM compared
)
SELECT id, version, login_name, user_level, birthday, gender,
       make_timestamp(epoch_us(arg_min(arrived_at, msg_offset))) AS valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS messages
FROM numbered
GROUP BY id, version, login_name, user_level, birthday, gender
