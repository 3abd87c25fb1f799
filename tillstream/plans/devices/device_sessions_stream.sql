WITH actions AS (
    SELECT mid, uid, ts, NULL AS evid FROM usable_launches
    UNION ALL
    SELECT mid, uid, ts, evid FROM usable_events
), pauses AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS pause FROM actions
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY mid ORDER BY ts) AS session FROM pauses
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) - count(evid) AS launches,
       count(evid) AS event_count, count(*) FILTER (evid = 'coupon') AS coupons, count(DISTINCT uid) AS accounts
FROM numbered
GROUP BY mid, session
