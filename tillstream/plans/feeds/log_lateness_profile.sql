WITH logs AS (
    SELECT 'startup' AS topic, ts, floor(epoch_us(arrived_at) / 10000000)::BIGINT AS batch FROM startup_logs
    UNION ALL
    SELECT 'event', ts, floor(epoch_us(arrived_at) / 10000000)::BIGINT FROM event_logs
), lags AS (
    SELECT topic, greatest(max(ts) OVER earlier - ts, 0) AS lag_ms
    FROM logs
    WHERE ts IS NOT NULL
    WINDOW earlier AS (PARTITION BY topic ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic, allowance_s, count(*) AS row_count, count(*) FILTER (lag_ms > allowance_s * 1000) AS late_rows,
       late_rows / row_count AS late_share, max(lag_ms) AS max_lag_ms
FROM (SELECT *, unnest([10, 60, 600, 3600, 86400]) AS allowance_s FROM lags)
GROUP BY topic, allowance_s
