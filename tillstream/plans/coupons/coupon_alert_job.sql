WITH windowed AS (
    SELECT doc ->> 'mid' AS mid, doc ->> 'uid' AS uid, doc ->> 'evid' AS evid, doc ->> 'itemid' AS itemid,
           ts AS event_ts, (floor(ts / 10000)::BIGINT + unnest(range(1, 31))) * 10000 AS window_end
    FROM checked_messages
    WHERE topic = 'event' AND reason IS NULL
), of_claimers AS (
    SELECT * FROM windowed QUALIFY bool_or(evid = 'coupon') OVER (PARTITION BY mid, window_end, uid)
), alerting AS (
    SELECT mid, window_end, strftime(epoch_ms(window_end) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M') AS end_minute,
           list(DISTINCT uid ORDER BY uid NULLS FIRST) AS uids,
           list_sort(list_distinct(list(itemid) FILTER (evid = 'coupon'))) AS item_ids,
           list(evid ORDER BY event_ts, uid NULLS FIRST, evid) AS events
    FROM of_claimers
    GROUP BY mid, window_end
    HAVING len(uids) >= 3 AND NOT bool_or(evid = 'clickItem')
)
SELECT mid || '_' || end_minute AS alert_id, mid, end_minute[1:10] AS alert_date, window_end AS ts,
       uids, item_ids, events
FROM alerting
QUALIFY window_end = max(window_end) OVER (PARTITION BY mid, end_minute)
