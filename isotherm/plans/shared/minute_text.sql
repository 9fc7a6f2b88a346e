-- The trimmed time text, if it has the shape of a minute.
nullif(regexp_extract(timestamp_utc, '^ *(\d{1,2}/\d{1,2}/\d{4} (?:[01]?\d|2[0-3]):\d{2}) *$', 1), '')
