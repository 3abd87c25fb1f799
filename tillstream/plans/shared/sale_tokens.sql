-- One row per sale and token of its name, with the token's share of the sale's BM25 score.
WITH words AS (
    SELECT dt, order_detail_id,
           unnest(regexp_extract_all(regexp_replace(lower(sku_name), '(\p{Han})', ' \1 ', 'g'), '[\pL\pN]+')) AS token
    FROM current_sales
), counted AS (
    SELECT dt, order_detail_id, token, count(*) AS f,
           sum(count(*)) OVER (PARTITION BY order_detail_id) AS name_length,
           count(*) OVER (PARTITION BY dt, token) AS sale_count,
           count(DISTINCT order_detail_id) OVER (PARTITION BY dt) AS day_sales,
           sum(count(*)) OVER (PARTITION BY dt) AS day_length
    FROM words
    GROUP BY dt, order_detail_id, token
)
SELECT *, day_length / day_sales AS mean_length,
       ln(1 + (day_sales - sale_count + 0.5) / (sale_count + 0.5)) AS idf,
       idf * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * name_length / mean_length)) AS score
FROM counted
