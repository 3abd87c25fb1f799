SELECT window_end, count(*) FILTER (ts >= window_end - 10000) AS newest_events, count(*) AS event_count,
       count(DISTINCT (mid, uid)) AS account_groups,
       count(DISTINCT (mid, uid)) FILTER (evid = 'coupon') AS claimer_groups
FROM window_events
GROUP BY ALL
