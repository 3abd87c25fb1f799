SELECT mid, window_end AS ts, mid || '_' || end_minute AS alert_id, uids, item_ids, event_count, is_stored AS "stored"
FROM alerting_windows
