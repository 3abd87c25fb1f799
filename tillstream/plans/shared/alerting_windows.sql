WITH alerting AS (
    SELECT mid, window_end, list(uid ORDER BY uid NULLS FIRST) AS uids, sum(events)::BIGINT AS event_count
    FROM window_accounts
    WHERE claimed
    GROUP BY ALL
    HAVING count(*) >= 3 AND NOT bool_or(viewed)
), items AS (
    SELECT mid, window_end, list_sort(list_distinct(list(itemid))) AS item_ids
    FROM window_events SEMI JOIN alerting USING (mid, window_end)
    WHERE evid = 'coupon'
    GROUP BY ALL
)
SELECT *, strftime(epoch_ms(window_end) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M') AS end_minute,
       window_end = max(window_end) OVER (PARTITION BY mid, floor(window_end / 60000)::BIGINT) AS is_stored
FROM alerting JOIN items USING (mid, window_end)
