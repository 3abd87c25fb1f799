SELECT *,
       TRY_CAST(order_price AS DECIMAL(18, 2)) AS price,
       if(regexp_full_match(sku_num, '[0-9]{1,6}'), TRY_CAST(sku_num AS INT), NULL) AS units
FROM order_detail
WHERE id IS NOT NULL AND order_id IS NOT NULL AND regexp_full_match(order_price, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
