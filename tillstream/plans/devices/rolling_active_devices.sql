WITH ages AS (
    SELECT mid, log_date::DATE AS active, unnest(range(30))::INT AS age FROM daily_first_launches
)
SELECT (active + age)::VARCHAR AS log_date, count(DISTINCT mid) FILTER (age = 0) AS dau,
       count(DISTINCT mid) FILTER (age < 7) AS wau, count(DISTINCT mid) AS mau, dau / mau AS stickiness
FROM ages
GROUP BY 1
HAVING dau > 0
