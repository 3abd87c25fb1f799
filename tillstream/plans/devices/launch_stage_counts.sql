WITH batched AS (
    SELECT mid, floor((ts + 28800000) / 86400000)::BIGINT AS day,
           floor(epoch_us(arrived_at) / 10000000)::BIGINT * 10000 AS batch_start,
           mid IS NOT NULL AND ts IS NOT NULL AS is_usable,
           is_usable AND batch_start = min(batch_start) OVER (PARTITION BY mid, day) AS is_unseen
    FROM startup_logs
)
SELECT batch_start, count(*) AS received, count(*) FILTER (is_usable) AS parsed,
       count(*) FILTER (is_unseen) AS unseen, count(DISTINCT (mid, day)) FILTER (is_unseen) AS kept
FROM batched
GROUP BY ALL
