WITH numbers AS (
    SELECT column_name, value, CASE WHEN isfinite(value) THEN value + 0 END AS finite, reading_id
    FROM (VALUES ('timestamp_epoch'), ('temp_f'), ('temp_c'), ('device_id')) AS names(column_name)
    LEFT JOIN (
        FROM readings UNPIVOT INCLUDE NULLS (value FOR column_name IN (timestamp_epoch, temp_f, temp_c, device_id))
    ) USING (column_name)
)
SELECT
    column_name,
    count(reading_id) AS n_rows,
    count(reading_id) - count(value) AS n_null,
    count(*) FILTER (isnan(value)) AS n_nan,
    count(*) FILTER (isinf(value)) AS n_infinite,
    count(DISTINCT finite) AS n_distinct,
    min(finite) AS min_value,
    max(finite) AS max_value,
    avg(finite) AS mean_value,
    stddev_pop(finite) AS sd_value
FROM numbers
GROUP BY column_name
UNION ALL
SELECT
    'timestamp_utc', count(*), count(*) - count(timestamp_utc), 0, 0, count(DISTINCT timestamp_utc),
    NULL, NULL, NULL, NULL
FROM readings
