SELECT *,
       if(json_type(doc, 'ts') IN ('BIGINT', 'UBIGINT'), TRY_CAST(doc ->> 'ts' AS BIGINT), NULL) AS ts,
       CASE
           WHEN topic NOT IN ('startup', 'event', 'order', 'order_line', 'user') THEN 'unknown_topic'
           WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
           WHEN (doc ->> if(topic IN ('startup', 'event'), 'mid', 'id')) IS NULL THEN 'no_key'
           WHEN topic = 'order_line' AND (doc ->> 'order_id') IS NULL THEN 'no_key'
           WHEN topic IN ('startup', 'event') AND ts IS NULL THEN 'bad_time'
           WHEN topic = 'order' AND (
               strftime(TRY_CAST(doc ->> 'create_time' AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = (doc ->> 'create_time')
           ) IS NOT TRUE THEN 'bad_time'
           WHEN topic IN ('order', 'order_line') AND regexp_full_match(
               doc ->> if(topic = 'order', 'total_amount', 'order_price'), '-?[0-9]{1,12}(\.[0-9]{1,2})?'
           ) IS NOT TRUE THEN 'bad_amount'
           WHEN topic = 'event' AND (doc ->> 'evid') IS NULL THEN 'no_action'
       END AS reason
FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM topic_messages)
