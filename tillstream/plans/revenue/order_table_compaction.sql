SELECT create_date, count(*) AS rows_before, count(*) FILTER (recency = 1) AS rows_after,
       count(DISTINCT id) - rows_after AS moved_away, (sum(amount) FILTER (recency = 1))::DOUBLE AS gmv
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) AS recency FROM usable_orders)
GROUP BY create_date
