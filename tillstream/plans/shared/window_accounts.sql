SELECT mid, window_end, uid, count(*) AS events,
       bool_or(evid = 'coupon') AS claimed, bool_or(evid = 'clickItem') AS viewed
FROM window_events
GROUP BY ALL
