-- The polls of the sync plans: what each one sees, and the cursor that it starts from.
SELECT
    poll,
    sees_until,
    greatest(
        {{saved_cursor}},
        (SELECT max("timestamp") FROM {{predictions}} WHERE inserted_at < earlier_polls_saw_until)
    ) AS cursor_before
FROM (
    VALUES
        (1, TIMESTAMP '-infinity', TIMESTAMP '2023-12-04'),
        (2, TIMESTAMP '2023-12-04', TIMESTAMP '2023-12-11'),
        (3, TIMESTAMP '2023-12-11', TIMESTAMP 'infinity')
) AS polls(poll, earlier_polls_saw_until, sees_until)
