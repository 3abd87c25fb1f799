WITH sized AS (
    SELECT *, count(*) OVER collection AS documents, avg(len(tokens)) OVER collection AS mean_length
    FROM hobby_tokens
    WINDOW collection AS (PARTITION BY index_name)
), found AS (
    SELECT *, len([token FOR token IN tokens IF token = term]) AS f, count(*) OVER (PARTITION BY index_name, term) AS n
    FROM (SELECT *, unnest(['购', '物']) AS term FROM sized)
    WHERE list_contains(tokens, term)
), scored AS (
    SELECT index_name, doc_type, doc_id,
           sum(ln(1 + (documents - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * len(tokens) / mean_length))) AS score,
           empid, name, gender, hobby, balance, age
    FROM found
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, index_name, doc_type, doc_id))::INT AS rank, *,
       count(*) OVER () AS total, max(score) OVER () AS max_score
FROM scored
QUALIFY rank <= 10
