SELECT index_name, doc_type, doc_id, empid, name, gender, hobby, balance, age,
       count(*) OVER (PARTITION BY index_name, doc_type, doc_id) AS version, if(seq IS NULL, 'typed', 'json') AS form
FROM (FROM staff_docs UNION ALL BY NAME FROM checked_actions WHERE outcome = 'indexed')
QUALIFY row_number() OVER (PARTITION BY index_name, doc_type, doc_id ORDER BY seq DESC NULLS LAST) = 1
