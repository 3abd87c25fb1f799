SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, itemid))::INT AS rank,
       itemid, count(*) AS claims
FROM (SELECT *, (floor(ts / 300000)::BIGINT + unnest(range(1, 13))) * 300000 AS window_end FROM usable_events)
WHERE evid = 'coupon' AND itemid IS NOT NULL
GROUP BY window_end, itemid
QUALIFY rank <= 10
