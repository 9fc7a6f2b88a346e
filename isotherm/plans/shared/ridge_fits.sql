-- One ridge fit for each `fit` in the caller's fit_rows(fit, penalty, timestamp_epoch, temp_f, device_id, temp_c).
-- The normal equations of the standardised features are solved by Cramer's rule.
WITH shifted AS (
    SELECT
        *,
        timestamp_epoch - min(timestamp_epoch) OVER fits AS x1,
        temp_f - min(temp_f) OVER fits AS x2,
        device_id - min(device_id) OVER fits AS x3,
        temp_c - min(temp_c) OVER fits AS y
    FROM fit_rows
    WINDOW fits AS (PARTITION BY fit)
), moments AS (
    SELECT
        fit,
        count(*) AS n_fitted,
        avg(timestamp_epoch) AS m1, avg(temp_f) AS m2, avg(device_id) AS m3, avg(temp_c) AS my,
        coalesce(1 / nullif(stddev_pop(x1), 0), 0) AS k1,
        coalesce(1 / nullif(stddev_pop(x2), 0), 0) AS k2,
        coalesce(1 / nullif(stddev_pop(x3), 0), 0) AS k3,
        1 + any_value(penalty) / coalesce(nullif(stddev_pop(y), 0), 1) AS d,
        covar_pop(x1, x2) * k1 * k2 AS r12, covar_pop(x1, x3) * k1 * k3 AS r13, covar_pop(x2, x3) * k2 * k3 AS r23,
        covar_pop(x1, y) * k1 AS c1, covar_pop(x2, y) * k2 AS c2, covar_pop(x3, y) * k3 AS c3
    FROM shifted
    GROUP BY fit
), cofactors AS (
    SELECT
        *,
        d * d - r23 * r23 AS a11, r13 * r23 - d * r12 AS a12, r12 * r23 - d * r13 AS a13,
        d * d - r13 * r13 AS a22, r12 * r13 - d * r23 AS a23, d * d - r12 * r12 AS a33,
        d * a11 + r12 * a12 + r13 * a13 AS determinant
    FROM moments
)
SELECT
    fit,
    n_fitted,
    k1 * (a11 * c1 + a12 * c2 + a13 * c3) / determinant AS w_epoch,
    k2 * (a12 * c1 + a22 * c2 + a23 * c3) / determinant AS w_temp_f,
    k3 * (a13 * c1 + a23 * c2 + a33 * c3) / determinant AS w_device,
    my - w_epoch * m1 - w_temp_f * m2 - w_device * m3 AS intercept
FROM cofactors
