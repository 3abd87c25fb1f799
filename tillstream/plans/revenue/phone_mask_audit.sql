SELECT create_date,
       CASE WHEN coalesce(consignee_tel, '') = '' THEN 'missing'
            WHEN longest_run >= 8 THEN 'hidden'
            WHEN longest_run = 7 THEN 'padded'
            ELSE 'unchanged' END AS outcome,
       count(*) AS order_count, count(DISTINCT consignee_tel) AS phones
FROM (
    SELECT *, list_max([length(run) FOR run IN regexp_extract_all(consignee_tel, '[A-Za-z0-9_]+')]) AS longest_run
    FROM current_orders
)
GROUP BY ALL
