WITH dated AS (
    SELECT *, doc ->> 'mid' AS mid,
           CASE topic WHEN 'order' THEN (doc ->> 'create_time')::TIMESTAMP
                      WHEN 'order_line' THEN make_timestamp(epoch_us(arrived_at)) + INTERVAL 8 HOUR
                      ELSE epoch_ms(ts) + INTERVAL 8 HOUR END::DATE AS day,
           epoch_us(day + INTERVAL 40 HOUR) AS closing, epoch_us(arrived_at) >= closing AS is_late
    FROM checked_messages
    WHERE reason IS NULL AND topic != 'user'
), claimers AS (
    SELECT mid, window_end, bool_or(evid = 'clickItem') AS viewed
    FROM (
        SELECT mid, doc ->> 'uid' AS uid, doc ->> 'evid' AS evid,
               (floor(ts / 10000)::BIGINT + unnest(range(1, 31))) * 10000 AS window_end
        FROM dated
        WHERE topic = 'event' AND NOT is_late
    )
    GROUP BY mid, window_end, uid
    HAVING bool_or(evid = 'coupon')
), alerts AS (
    SELECT DISTINCT mid, date_trunc('minute', epoch_ms(window_end) + INTERVAL 8 HOUR) AS end_minute
    FROM claimers
    GROUP BY mid, window_end
    HAVING count(*) >= 3 AND NOT bool_or(viewed)
), paired AS (
    SELECT DISTINCT l.day, l.msg_offset
    FROM dated l JOIN dated o ON (o.doc ->> 'id') = (l.doc ->> 'order_id')
    WHERE l.topic = 'order_line' AND o.topic = 'order' AND NOT o.is_late
      AND abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) <= 300000000
)
SELECT d.day::VARCHAR AS day, max(closing) <= (SELECT epoch_us(max(arrived_at)) FROM topic_messages) AS closed,
       count(*) FILTER (NOT is_late) AS accepted, count(*) FILTER (is_late) AS late,
       count(DISTINCT mid) FILTER (topic = 'startup' AND NOT is_late) AS devices,
       (SELECT count(*) FROM paired WHERE paired.day = d.day) AS paired_lines,
       (SELECT count(*) FROM alerts WHERE end_minute::DATE = d.day) AS alerts
FROM dated d
GROUP BY d.day
