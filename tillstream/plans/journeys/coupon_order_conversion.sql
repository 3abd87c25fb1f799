WITH first_claims AS (
    SELECT uid, itemid, strftime(epoch_ms(ts) + INTERVAL 8 HOUR, '%Y-%m-%d') AS claim_date, min(ts) AS claim_ts
    FROM usable_events
    WHERE evid = 'coupon' AND uid IS NOT NULL AND itemid IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, EXISTS (
        FROM current_sales WHERE user_id = uid AND sku_id = itemid AND create_ts - claim_ts BETWEEN 0 AND 86400000
    ) AS converts
    FROM first_claims
)
SELECT claim_date, itemid, count(*) AS claims, count(*) FILTER (converts) AS converted, converted / claims AS rate
FROM judged
GROUP BY claim_date, itemid
