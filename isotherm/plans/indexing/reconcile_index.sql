WITH expected AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM {{predictions}}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY doc_id)
)
SELECT
    doc_id,
    coalesce(n, 0) AS n_rows,
    CASE
        WHEN indexed.event_ts IS NULL THEN 'missing'
        WHEN n IS NULL THEN 'orphan'
        WHEN indexed.actual_temp_c = expected.actual_temp_c AND indexed.predicted_temp_c = expected.predicted_temp_c
            THEN 'current'
        ELSE 'stale'
    END AS status
FROM expected FULL JOIN index_documents AS indexed USING (doc_id)
