WITH base AS (
    SELECT * FROM usable_launches
    WHERE strftime(make_timestamp(epoch_us(arrived_at)) + INTERVAL 8 HOUR, '%Y-%m-%d') <= log_date
    QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, msg_offset) = 1
)
SELECT log_date, mid, merged.msg_offset, merged.ts, merged.log_hour,
       CASE WHEN base.ts IS NULL THEN 'inserted'
            WHEN base.msg_offset != merged.msg_offset THEN 'replaced'
            ELSE 'unchanged' END AS change,
       base.ts AS base_ts
FROM daily_first_launches merged LEFT JOIN base USING (log_date, mid)
