WITH silver AS MATERIALIZED (SELECT * FROM ${silver_build}),
metrics AS (
    SELECT count(*) AS bronze_rows,
           (SELECT count(*) FROM ${parse_dates} WHERE was_placeholder) AS placeholders_nulled,
           count(*) - count(c.inspection_date) AS inspection_date_nulls,
           count(*) - count(c.grade_date) AS grade_date_nulls,
           count(*) - count(c.record_date) AS record_date_nulls,
           count(*) - count(c.score) AS score_nulls,
           count(*) - count(c.cuisine_description) AS cuisine_description_nulls,
           count(*) - count(c.dba) AS dba_nulls,
           count(*) - count(c.zipcode) AS zipcode_nulls,
           (SELECT count(*) FROM ${coerce_score} WHERE outcome IN ('not_number', 'not_whole')) AS score_new_nulls,
           count(*) FILTER (c.boro = 'UNKNOWN' AND coalesce(raw.boro, '') NOT ILIKE '%unknown%') AS boro_replaced,
           (SELECT count(*) FROM silver) AS silver_rows,
           count(*) - (SELECT count(*) FROM silver) AS duplicates_removed,
           (SELECT count(*) FROM silver WHERE silver.inspection_date IS NULL) AS undated_rows_excluded
    FROM ${cleaned_citations} c JOIN citations raw USING (row_seq)
)
UNPIVOT metrics ON COLUMNS(*) INTO NAME metric VALUE value
