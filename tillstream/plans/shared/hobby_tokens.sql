SELECT *, regexp_extract_all(regexp_replace(lower(hobby), '(\p{Han})', ' \1 ', 'g'), '[\pL\pN]+') AS tokens
FROM staff_docs
WHERE len(tokens) > 0
