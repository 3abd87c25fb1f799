SELECT gender, (row_number() OVER (ORDER BY count(*) DESC, gender))::INT AS rank,
       count(*) AS doc_count, avg(age) AS avg_age
FROM hobby_tokens
WHERE list_has_any(tokens, ['购', '物']) AND gender IS NOT NULL
GROUP BY gender
QUALIFY rank <= 10
