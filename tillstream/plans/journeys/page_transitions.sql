SELECT pgid, npgid, count(*) AS moves, count(DISTINCT mid) AS devices,
       count(*) FILTER (evid = 'coupon') AS coupon_moves, count(*) / sum(count(*)) OVER (PARTITION BY pgid) AS share
FROM usable_events
WHERE pgid IS NOT NULL AND npgid IS NOT NULL
GROUP BY pgid, npgid
