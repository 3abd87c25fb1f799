SELECT alert_date, (row_number() OVER (PARTITION BY alert_date ORDER BY count(*) DESC, itemid))::INT AS rank,
       itemid, count(*) AS alerts
FROM (SELECT end_minute[1:10] AS alert_date, unnest(item_ids) AS itemid FROM alerting_windows WHERE is_stored)
GROUP BY alert_date, itemid
QUALIFY rank <= 10
