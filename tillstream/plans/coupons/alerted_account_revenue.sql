WITH flags AS (
    SELECT uid, min(window_end) AS flagged_ts
    FROM (SELECT window_end, unnest(uids) AS uid FROM alerting_windows)
    GROUP BY ALL
)
SELECT create_date, count(*) AS order_count, sum(amount)::DOUBLE AS gmv,
       count(*) FILTER (flagged_ts <= create_ts) AS flagged_orders,
       sum(if(flagged_ts <= create_ts, amount, 0))::DOUBLE AS flagged_gmv
FROM current_orders LEFT JOIN flags ON uid = user_id
GROUP BY ALL
