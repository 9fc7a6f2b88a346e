SELECT
    doc_id, "timestamp", actual_temp_c, predicted_temp_c,
    CASE
        WHEN row_id IS NULL THEN 'kept'
        WHEN doc_id IN (SELECT doc_id FROM index_documents) THEN 'replaced'
        ELSE 'inserted'
    END AS action
FROM (FROM {{documents}} UNION ALL BY NAME FROM {{predictions}})
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY row_id DESC NULLS LAST) = 1
