WITH points AS (
    SELECT device_id, timestamp_epoch AS epoch, arg_max(temp_c, reading_id) AS temp_c
    FROM readings
    WHERE {{is_in_series}}
    GROUP BY ALL
), pairs AS (
    SELECT *, lead(epoch) OVER timeline - epoch AS gap, lead(temp_c) OVER timeline - temp_c AS rise
    FROM points
    WINDOW timeline AS (PARTITION BY device_id ORDER BY epoch)
), later_times AS (
    SELECT *, (floor(epoch)::BIGINT // 300 + unnest(range(1, 7))) * 300 AS second FROM pairs WHERE gap <= 1800
), series AS (
    SELECT device_id, epoch::BIGINT AS second, temp_c, 0::DOUBLE AS gap FROM points WHERE epoch % 300 = 0
    UNION ALL
    SELECT device_id, second, temp_c + rise * (second - epoch) / gap, gap FROM later_times WHERE second < epoch + gap
)
SELECT
    device_id,
    make_timestamp(second * 1000000) AS grid_time,
    CASE WHEN abs(temp_c) <= 1e-9 THEN 0 ELSE temp_c END AS temp_c,
    gap AS gap_seconds
FROM series
