SELECT uid, count(*) AS devices, min(earliest) AS first_ts, list(earliest ORDER BY earliest)[3] AS flagged_ts,
       max(newest) AS last_ts
FROM (SELECT uid, mid, min(ts) AS earliest, max(ts) AS newest FROM usable_events WHERE evid = 'coupon' GROUP BY ALL)
WHERE uid IS NOT NULL
GROUP BY uid
HAVING devices >= 3
