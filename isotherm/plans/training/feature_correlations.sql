WITH names(name) AS (
    VALUES ('device_id'), ('temp_c'), ('temp_f'), ('timestamp_epoch')
), cells AS (
    SELECT reading_id, name, value - min(value) OVER (PARTITION BY name) AS value
    FROM (SELECT * FROM readings WHERE {{is_sound}})
    UNPIVOT (value FOR name IN (device_id, temp_c, temp_f, timestamp_epoch))
)
SELECT
    one.name AS column_a,
    other.name AS column_b,
    count(a.value) AS n_rows,
    covar_pop(a.value, b.value) AS covariance,
    covariance / nullif(stddev_pop(a.value) * stddev_pop(b.value), 0) AS correlation
FROM names AS one
JOIN names AS other ON one.name < other.name
LEFT JOIN cells AS a ON a.name = one.name
LEFT JOIN cells AS b ON b.name = other.name AND b.reading_id = a.reading_id
GROUP BY one.name, other.name
