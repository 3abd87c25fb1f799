WITH steps AS (
    SELECT *, window_end - lag(window_end) OVER (PARTITION BY mid ORDER BY window_end) AS step FROM alerting_windows
), numbered AS (
    SELECT *, count(*) FILTER (step > 10000) OVER (PARTITION BY mid ORDER BY window_end) AS episode FROM steps
)
SELECT mid, min(window_end) AS first_ts, max(window_end) AS last_ts, count(*) AS windows,
       len(list_distinct(flatten(list(uids)))) + max((uids[1] IS NULL)::INT) AS accounts,
       max(len(uids)) AS peak_accounts, len(list_distinct(flatten(list(item_ids)))) AS item_count
FROM numbered
GROUP BY mid, episode
