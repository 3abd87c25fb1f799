SELECT mid, doc ->> 'uid' AS uid, doc ->> 'appid' AS appid, doc ->> 'area' AS area, doc ->> 'os' AS os,
       doc ->> 'ch' AS ch, doc ->> 'type' AS type, doc ->> 'vs' AS vs, log_date, log_hour, ts
FROM topic_first_launches
