WITH RECURSIVE contents AS MATERIALIZED (
    SELECT order_id, sku_id, count(DISTINCT order_id) OVER () AS total, count(*) OVER (PARTITION BY sku_id) AS own
    FROM (SELECT DISTINCT order_id, sku_id FROM current_sales WHERE sku_id IS NOT NULL)
    QUALIFY own >= 3 AND own * 1000 >= total
), grown AS (
    SELECT order_id, [sku_id] AS sku_ids, own / total AS by_chance, total FROM contents
    UNION ALL
    SELECT order_id, list_append(sku_ids, sku_id), by_chance * own / grown.total, grown.total
    FROM grown JOIN contents USING (order_id)
    WHERE len(sku_ids) < 4 AND sku_id > sku_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY sku_ids, sku_id) >= greatest(3, grown.total / 1000)
)
SELECT sku_ids, len(sku_ids)::INT AS set_size, count(*) AS baskets, baskets / min(total) AS support,
       support / min(by_chance) AS lift
FROM grown
WHERE len(sku_ids) > 1
GROUP BY sku_ids
