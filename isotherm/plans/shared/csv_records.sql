-- The records of both CSV tables, each with its list of unquoted fields; an empty field is null.
WITH lines AS (
    SELECT 'training_lines' AS source, * FROM training_lines
    UNION ALL
    SELECT 'replay_lines', * FROM replay_lines
)
SELECT
    source,
    file_name,
    [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || regexp_replace(line_text, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
FROM lines
WHERE line_no <> 1 AND regexp_matches(line_text, '\S')
