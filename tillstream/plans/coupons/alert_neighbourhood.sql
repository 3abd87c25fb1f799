WITH RECURSIVE reached AS (
    SELECT DISTINCT mid, 0 AS hops FROM alerting_windows
    UNION
    SELECT mid, hops + 1
    FROM (SELECT DISTINCT uid, hops FROM reached JOIN claim_links USING (mid) WHERE hops < 3)
    JOIN claim_links USING (uid)
)
SELECT mid, min(hops) AS hops FROM reached GROUP BY ALL
