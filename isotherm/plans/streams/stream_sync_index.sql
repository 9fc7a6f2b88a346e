SELECT doc_id, "timestamp", actual_temp_c, predicted_temp_c, row_id
FROM (FROM {{documents}} UNION ALL BY NAME (FROM {{predictions}} WHERE inserted_at > {{saved_cursor}}))
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY row_id DESC NULLS LAST) = 1
