WITH hours AS (
    SELECT log_date AS day, 'dau' AS id, log_hour AS hour, count(*)::DOUBLE AS value
    FROM daily_first_launches
    GROUP BY ALL
    UNION ALL
    SELECT create_date, 'order_amount', create_hour, sum(amount)::DOUBLE FROM current_orders GROUP BY ALL
)
SELECT day, id, 'today' AS period, hour, value FROM hours
UNION ALL
SELECT (day::DATE + 1)::VARCHAR AS next_day, id, 'yesterday', hour, value
FROM hours
WHERE next_day IN (SELECT day FROM hours)
