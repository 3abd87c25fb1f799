SELECT db_name, table_name, entry_type, event_type,
       CASE WHEN db_name = 'shop' AND entry_type = 'ROWDATA' THEN CASE
           WHEN table_name = 'order_info' AND event_type = 'INSERT' THEN 'order'
           WHEN table_name = 'order_detail' AND event_type = 'INSERT' THEN 'order_line'
           WHEN table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') THEN 'user'
       END END AS topic,
       count(*) AS deliveries, count(DISTINCT seq) AS entries,
       coalesce(sum(list_count(row_images)) FILTER (delivery = 1), 0)::BIGINT AS images,
       max(seq) AS last_seq
FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS delivery FROM change_entries)
GROUP BY ALL
