-- A column goes out as numbers only if each of its non-empty fields is one.
SELECT
    timestamp_utc,
    CASE
        WHEN count(timestamp_epoch) OVER () = count(fields[2]) OVER () AND isfinite(timestamp_epoch)
        THEN timestamp_epoch
    END AS timestamp_epoch,
    CASE WHEN count(temp_f) OVER () = count(fields[3]) OVER () AND isfinite(temp_f) THEN temp_f END AS temp_f,
    CASE WHEN count(temp_c) OVER () = count(fields[4]) OVER () AND isfinite(temp_c) THEN temp_c END AS temp_c,
    CASE
        WHEN count(device_id) OVER () = count(fields[5]) OVER () AND isfinite(device_id) THEN device_id
    END AS device_id,
    5 AS n_fields
FROM {{csv_readings}}
WHERE source = 'replay_lines'
