SELECT seq, bulk_id, index_name, doc_type, doc_id,
       body ->> 'empid' AS empid, body ->> 'name' AS name, body ->> 'gender' AS gender, body ->> 'hobby' AS hobby,
       TRY_CAST(body ->> 'balance' AS DOUBLE) AS balance, TRY_CAST(body ->> 'age' AS INT) AS age,
       CASE
           WHEN op IS NULL OR op NOT IN ('index', 'delete') THEN 'bad_op'
           WHEN index_name IS NULL OR doc_type IS NULL OR (op = 'delete' AND doc_id IS NULL) THEN 'bad_address'
           WHEN op = 'delete' THEN 'deleted'
           WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
           WHEN json_type(body, 'balance') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_field'
           WHEN json_type(body, 'age') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'bad_field'
           WHEN (body ->> 'age') IS NOT NULL AND age IS NULL THEN 'bad_field'
           WHEN doc_id IS NULL THEN 'appended'
           ELSE 'indexed'
       END AS outcome
FROM (SELECT DISTINCT *, TRY_CAST(doc AS JSON) AS body FROM doc_actions)
