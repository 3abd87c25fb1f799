WITH requests AS (
    SELECT *,
           CASE WHEN (strftime(TRY_CAST(req_date AS DATE), '%Y-%m-%d') = req_date) IS NOT TRUE THEN 'bad_date'
                WHEN (startpage >= 1 AND page_size >= 0) IS NOT TRUE THEN 'bad_page' END AS error,
           regexp_extract_all(regexp_replace(lower(keyword), '(\p{Han})', ' \1 ', 'g'), '[\pL\pN]+') AS terms
    FROM search_requests
), hits AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, order_detail_id) AS rank
    FROM (
        SELECT request_id, startpage, page_size, order_detail_id, sum(score) AS score
        FROM requests JOIN sale_tokens ON dt = req_date AND list_contains(terms, token)
        WHERE error IS NULL
        GROUP BY ALL
    ) JOIN current_sales USING (order_detail_id)
), summaries AS (
    SELECT request_id, count(*) AS total,
           round_even(10000 * count_if(user_age < 20) / count(*), 0) / 100 AS age_under_20,
           round_even(10000 * count_if(user_age BETWEEN 20 AND 29) / count(*), 0) / 100 AS age_20_to_29,
           round_even(10000 * count_if(user_age >= 30) / count(*), 0) / 100 AS age_30_up,
           round_even(10000 * count_if(user_gender = 'M') / nullif(count(user_gender), 0), 0) / 100 AS male,
           round_even(10000 * count_if(user_gender != 'M') / nullif(count(user_gender), 0), 0) / 100 AS female
    FROM hits
    GROUP BY request_id
)
SELECT request_id, error, if(error IS NULL, coalesce(summaries.total, 0), NULL) AS total,
       age_under_20, age_20_to_29, age_30_up, male, female, rank, order_detail_id
FROM requests
LEFT JOIN summaries USING (request_id)
LEFT JOIN (FROM hits WHERE (rank - 1) // nullif(page_size, 0) = startpage - 1) USING (request_id)
