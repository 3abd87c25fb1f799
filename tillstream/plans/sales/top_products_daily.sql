SELECT dt, (row_number() OVER (PARTITION BY dt ORDER BY sum(price * sale.units) DESC, sku_id))::INT AS rank, sku_id,
       sum(price * sale.units)::DOUBLE AS amount, sum(sale.units)::BIGINT AS units, count(*) AS sale_count,
       count(DISTINCT user_id) AS buyers
FROM current_sales sale
WHERE sku_id IS NOT NULL AND sale.units IS NOT NULL
GROUP BY dt, sku_id
QUALIFY rank <= 10
