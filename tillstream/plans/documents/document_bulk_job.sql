SELECT index_name, doc_type, doc_id, seq, empid, name, gender, hobby, balance, age
FROM (FROM staff_docs UNION ALL BY NAME FROM checked_actions WHERE outcome NOT LIKE 'bad%')
WINDOW writes AS (PARTITION BY index_name, doc_type, doc_id ORDER BY seq DESC NULLS LAST)
QUALIFY outcome IS DISTINCT FROM 'deleted' AND (doc_id IS NULL OR row_number() OVER writes = 1)
