WITH claimers AS (
    SELECT mid, window_end, bool_or(evid = 'clickItem') AS viewed
    FROM (
        SELECT doc ->> 'mid' AS mid, doc ->> 'uid' AS uid, doc ->> 'evid' AS evid,
               (ts // 10000 + unnest(range(1, 31))) * 10000 AS window_end
        FROM checked_messages
        WHERE topic = 'event' AND reason IS NULL
          AND ts BETWEEN epoch_us(arrived_at) // 1000 - 60000 AND epoch_us(arrived_at) // 1000 + 86400000
    )
    GROUP BY mid, window_end, uid
    HAVING bool_or(evid = 'coupon')
)
SELECT mid, window_end, count(*) AS accounts, strftime(epoch_ms(window_end) + INTERVAL 8 HOUR, '%Y-%m-%d') AS alert_date
FROM claimers
GROUP BY mid, window_end
HAVING accounts >= 3 AND NOT bool_or(viewed)
