WITH cells AS (
    SELECT source, file_name, column_name, nullif(trim(fields[position], ' '), '') AS field
    FROM {{csv_records}}, (
        VALUES (1, 'timestamp_utc'), (2, 'timestamp_epoch'), (3, 'temp_f'), (4, 'temp_c'), (5, 'device_id')
    ) AS names(position, column_name)
)
SELECT
    source,
    file_name,
    column_name,
    count(field) AS n_values,
    CASE
        WHEN bool_and(regexp_full_match(field, '[+-]?\d{1,18}')) THEN 'bigint'
        WHEN bool_and({{is_number}}) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    (column_name = 'timestamp_utc') = (inferred_type = 'string') AS fits_scorer
FROM cells
GROUP BY source, file_name, column_name
