SELECT row_number() OVER (ORDER BY reading_id) AS row_no, *
FROM readings
QUALIFY row_no <= 1000000
