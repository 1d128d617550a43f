-- The grade date keeps the placeholder day, so reading the inspection date in its place reveals it.
WITH raw_rows AS (SELECT * REPLACE (inspection_date AS grade_date) FROM citations),
revealed AS (SELECT row_seq, grade_date::DATE AS day FROM ${cleaned_rows})
SELECT row_seq, inspection_date, grade_date, record_date,
       day IS NOT DISTINCT FROM DATE '1900-01-01' AS was_placeholder
FROM ${cleaned_citations} JOIN revealed USING (row_seq)
