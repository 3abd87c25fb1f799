WITH matches AS (
    SELECT * FROM current_sales
    WHERE order_detail_id IN (SELECT order_detail_id FROM sale_tokens WHERE token IN ('red', '手', '机'))
)
SELECT dt, 'gender' AS facet, user_gender AS bucket, count(*) AS hits,
       (row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, user_gender))::INT AS rank
FROM matches
WHERE user_gender IS NOT NULL
GROUP BY dt, user_gender
QUALIFY rank <= 10
UNION ALL
SELECT dt, 'age', user_age::VARCHAR, count(*),
       (row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, user_age))::INT AS rank
FROM matches
GROUP BY dt, user_age
QUALIFY rank <= 100
