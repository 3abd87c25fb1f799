WITH RECURSIVE descent AS (
    SELECT id, amount, id AS root_id, 0 AS depth
    FROM current_orders
    WHERE coalesce(parent_order_id, '') = '' OR parent_order_id NOT IN (SELECT id FROM current_orders)
    UNION ALL
    SELECT child.id, child.amount, root_id, depth + 1
    FROM descent JOIN current_orders child ON child.parent_order_id = descent.id AND descent.id != ''
), families AS (
    SELECT root_id, count(*) AS family_orders, sum(amount)::DOUBLE AS family_gmv FROM descent GROUP BY ALL
)
SELECT id, root_id, depth, family_orders, family_gmv
FROM current_orders LEFT JOIN descent USING (id) LEFT JOIN families USING (root_id)
