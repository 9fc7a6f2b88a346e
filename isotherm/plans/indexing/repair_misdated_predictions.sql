WITH judged AS (
    SELECT
        *,
        try_strptime(strftime("timestamp", '%Y-%d-%m %H:%M:%S.%f'), '%Y-%m-%d %H:%M:%S.%f') AS swapped,
        coalesce(
            abs(epoch_us(swapped) - epoch_us(inserted_at)) < abs(epoch_us("timestamp") - epoch_us(inserted_at)), false
        ) AS is_moved
    FROM {{predictions}}
), repaired AS (
    SELECT * REPLACE (
        CASE WHEN is_moved THEN swapped ELSE "timestamp" END AS "timestamp",
        CASE WHEN is_moved THEN strftime(swapped, '%Y-%m-%dT%H:%M:%S.%gZ') ELSE doc_id END AS doc_id
    )
    FROM judged
)
SELECT
    doc_id, "timestamp", actual_temp_c, predicted_temp_c,
    count(*) OVER (PARTITION BY doc_id) AS n_rows,
    count(*) FILTER (is_moved) OVER (PARTITION BY doc_id) AS n_moved
FROM repaired
QUALIFY row_id = max(row_id) OVER (PARTITION BY doc_id)
UNION ALL
SELECT *, 0, 0 FROM {{documents}} WHERE doc_id NOT IN (SELECT doc_id FROM judged UNION SELECT doc_id FROM repaired)
