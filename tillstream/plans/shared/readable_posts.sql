SELECT post_id, doc, floor(epoch_us(received_at) / 1000)::BIGINT AS ts,
       strftime(epoch_ms(ts) + INTERVAL 8 HOUR, '%Y-%m-%d') AS log_date,
       if((doc ->> 'type') = 'startup', 'startup', 'event') AS topic,
       doc ->> 'mid' AS mid, doc ->> 'uid' AS uid, doc ->> 'evid' AS evid
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM log_posts)
WHERE json_type(doc) = 'OBJECT'
