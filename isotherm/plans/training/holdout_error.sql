WITH finite AS (
    SELECT 1 AS fit, *, {{hashed_split}} AS split FROM readings WHERE {{is_finite_reading}}
), fit_rows AS (
    SELECT 0.1 AS penalty, * FROM finite WHERE split = 'train'
)
SELECT
    split,
    count(*) AS n_rows,
    sqrt(avg(pow({{prediction}} - temp_c, 2))) AS rmse,
    avg(abs({{prediction}} - temp_c)) AS mae
FROM finite LEFT JOIN {{ridge_fits}} USING (fit)
GROUP BY split
