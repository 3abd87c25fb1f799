SELECT order_detail_id, dt, sku_name, score,
       row_number() OVER (PARTITION BY dt ORDER BY round(score, 6) DESC, order_detail_id) AS rank,
       (rank - 1) // 5 + 1 AS page
FROM (SELECT order_detail_id, sum(score) AS score FROM sale_tokens WHERE token IN ('red', '手', '机') GROUP BY ALL)
JOIN current_sales USING (order_detail_id)
