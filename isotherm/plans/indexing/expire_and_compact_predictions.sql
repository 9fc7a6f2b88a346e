WITH hours AS (
    SELECT
        max(row_id) AS row_id,
        date_trunc('hour', "timestamp") AS hour_start,
        avg(actual_temp_c) FILTER (is_finite) AS actual,
        avg(predicted_temp_c) FILTER (is_finite) AS predicted,
        count(*) AS n_rows,
        count(*) FILTER (is_finite) AS n_finite
    FROM {{predictions}}
    WHERE "timestamp" < TIMESTAMP '2023-12-11'
    GROUP BY hour_start
)
SELECT
    'live' AS tier, row_id, "timestamp", actual_temp_c, predicted_temp_c,
    1::BIGINT AS n_rows, is_finite::BIGINT AS n_finite
FROM {{predictions}}
WHERE "timestamp" >= TIMESTAMP '2023-12-11'
UNION ALL
SELECT
    'archive', row_id, hour_start,
    CASE WHEN abs(actual) <= 1e-9 THEN 0 ELSE actual END,
    CASE WHEN abs(predicted) <= 1e-9 THEN 0 ELSE predicted END,
    n_rows, n_finite
FROM hours
