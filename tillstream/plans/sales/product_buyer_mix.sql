SELECT sku_id, count(*) AS sale_count,
       round_even(10000 * count(*) FILTER (user_age < 20) / count(*), 0) / 100 AS age_under_20,
       round_even(10000 * count(*) FILTER (user_age BETWEEN 20 AND 29) / count(*), 0) / 100 AS age_20_to_29,
       round_even(10000 * count(*) FILTER (user_age >= 30) / count(*), 0) / 100 AS age_30_up,
       round_even(10000 * count(*) FILTER (user_gender = 'M') / nullif(count(user_gender), 0), 0) / 100 AS male,
       round_even(10000 * count(*) FILTER (user_gender != 'M') / nullif(count(user_gender), 0), 0) / 100 AS female
FROM current_sales
WHERE sku_id IS NOT NULL
GROUP BY ALL
