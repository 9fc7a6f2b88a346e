SELECT
    batch_id,
    count(DISTINCT inserted_at) AS n_attempts,
    min(inserted_at) AS first_attempt_at,
    max(inserted_at) AS last_attempt_at,
    count(*) AS n_rows,
    count(*) FILTER (inserted_at < latest) AS n_surplus
FROM (SELECT *, max(inserted_at) OVER (PARTITION BY batch_id) AS latest FROM {{predictions}})
GROUP BY batch_id
HAVING n_attempts > 1
