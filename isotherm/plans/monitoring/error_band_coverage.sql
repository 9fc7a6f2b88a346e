WITH band AS (
    SELECT abs_error AS band_c
    FROM {{predictions}}
    WHERE is_finite AND inserted_at < '2023-12-08'
    QUALIFY row_number() OVER (ORDER BY abs_error) = (95 * count(*) OVER () + 99) // 100
)
SELECT
    inserted_at::DATE AS inserted_date,
    band_c,
    count(*) AS n_rows,
    count(*) FILTER (abs_error <= band_c) AS n_inside,
    n_inside / n_rows AS coverage
FROM {{predictions}}, band
WHERE is_finite AND inserted_at >= '2023-12-08'
GROUP BY inserted_date, band_c
