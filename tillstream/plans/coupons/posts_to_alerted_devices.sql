WITH claimers AS (
    SELECT mid, window_end, uid, bool_or(evid = 'clickItem') AS viewed
    FROM (SELECT *, (floor(ts / 10000)::BIGINT + unnest(range(1, 31))) * 10000 AS window_end FROM readable_posts)
    WHERE topic = 'event' AND mid IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(evid = 'coupon')
), throttled AS (
    SELECT mid, window_end
    FROM claimers
    GROUP BY mid, window_end
    HAVING count(*) >= 3 AND NOT bool_or(viewed)
    QUALIFY window_end = max(window_end) OVER (PARTITION BY mid, floor(window_end / 60000)::BIGINT)
)
SELECT strftime(epoch_ms(window_end) + INTERVAL 8 HOUR, '%Y-%m-%d') AS alert_date, mid,
       count(*) AS alerts, min(window_end) AS first_ts, max(window_end) AS last_ts
FROM throttled
GROUP BY ALL
