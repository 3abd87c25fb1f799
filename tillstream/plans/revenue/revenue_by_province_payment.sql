SELECT (3 - bit_count(grouping(create_date, province_id, payment_way)))::INT AS depth,
       create_date, province_id, payment_way, count(*) AS order_count, count(DISTINCT user_id) AS buyers,
       sum(amount)::DOUBLE AS gmv, gmv / order_count AS mean_amount
FROM current_orders
GROUP BY ROLLUP (create_date, province_id, payment_way)
HAVING order_count > 0
