WITH views AS (
    SELECT uid, itemid, min(ts) AS viewed_ts
    FROM usable_events
    WHERE evid = 'clickItem' AND uid IS NOT NULL AND itemid IS NOT NULL
    GROUP BY ALL
), carts AS (
    SELECT *, (
        SELECT min(ts) FROM usable_events e
        WHERE e.uid = views.uid AND e.itemid = views.itemid AND evid = 'addCart' AND ts > viewed_ts
    ) AS carted_ts
    FROM views
)
SELECT itemid, count(*) AS viewed, count(carted_ts) AS carted,
       count(*) FILTER (
           EXISTS (FROM current_sales WHERE user_id = uid AND sku_id = itemid AND create_ts > carted_ts)
       ) AS bought
FROM carts
GROUP BY itemid
