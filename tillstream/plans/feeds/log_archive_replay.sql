SELECT log_date, topic, count(*) AS line_count,
       count(mid) FILTER (topic = 'startup' OR evid IS NOT NULL) AS usable,
       count(DISTINCT mid) FILTER (topic = 'startup' OR evid IS NOT NULL) AS devices,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM readable_posts
GROUP BY ALL
