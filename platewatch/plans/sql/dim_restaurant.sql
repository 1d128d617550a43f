WITH ranked_rows AS (
    SELECT *, row_number() OVER (ORDER BY record_date DESC NULLS LAST, row_seq) AS place FROM ${silver_build}
)
SELECT * FROM ${latest_attributes}
