WITH cohorts AS (
    SELECT mid, log_date AS cohort_date, ch, count(*) OVER (PARTITION BY log_date, ch) AS cohort_size
    FROM daily_first_launches
    WHERE is_new
)
SELECT cohort_date, cohorts.ch, (log_date::DATE - cohort_date::DATE)::INT AS day_offset, cohort_size,
       count(*) AS retained, count(*) / cohort_size AS retention
FROM cohorts JOIN daily_first_launches USING (mid)
GROUP BY cohort_date, cohorts.ch, day_offset, cohort_size
