SELECT topic, member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       field IN ('mid', 'uid', 'appid', 'area', 'os', 'type', 'ts')
           OR (topic = 'startup' AND field IN ('ch', 'vs'))
           OR (topic = 'event' AND field IN ('evid', 'pgid', 'npgid', 'itemid')) AS declared,
       count(*) AS posts, min(log_date) AS first_day, max(log_date) AS last_day
FROM readable_posts, json_each(doc) AS member
GROUP BY ALL
