-- The thirteen metrics of the Bronze profile, as one row.
WITH bronze AS MATERIALIZED (SELECT * FROM ${bronze_csv_round_trip}),
cells AS (UNPIVOT bronze ON COLUMNS(* EXCLUDE (row_seq)) INTO NAME name VALUE text),
texts AS (SELECT DISTINCT text FROM cells),
compared AS (
    SELECT row_seq, name,
           if(bool_and(digits IS NOT NULL) OVER (PARTITION BY name), digits || 'e' || power, text) AS value
    FROM cells LEFT JOIN ${numbers} USING (text)
),
contents AS (
    SELECT list([name, value] ORDER BY name) AS content
    FROM bronze LEFT JOIN compared USING (row_seq)
    GROUP BY row_seq
),
zeros AS (SELECT text FROM ${numbers} WHERE whole = 0)
SELECT count(*) AS row_count,
       (SELECT count(*) - 1 FROM (DESCRIBE citations)) AS column_count,
       count(*) - count(score) AS null_score_count,
       count(*) - count(grade) AS null_grade_count,
       count(*) - count(grade_date) AS null_grade_date_count,
       count(*) - count(violation_code) AS null_violation_code_count,
       count(*) - count(violation_description) AS null_violation_description_count,
       count(*) - count(cuisine_description) AS null_cuisine_description_count,
       count(*) - count(zipcode) AS null_zipcode_count,
       count(*) FILTER (regexp_matches(inspection_date, '^[\p{Z}\t-\r\x1c-\x1f\x{85}]*(1900-01-01|0?1/0?1/1900)'))
           AS placeholder_inspection_date_count,
       count(zeros.text) AS invalid_boro_zero_count,
       count(DISTINCT cuisine_description) AS distinct_cuisine_count,
       (SELECT count(*) - count(DISTINCT content) FROM contents) AS duplicate_row_count
FROM bronze LEFT JOIN zeros ON zeros.text = boro
