-- The cleaning rules over `raw_rows`, which must have row_seq and the 27 data columns.
WITH present AS (
    SELECT row_seq,
           CASE WHEN COLUMNS(* EXCLUDE (row_seq)) NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
               '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
           ) THEN COLUMNS(* EXCLUDE (row_seq)) END
    FROM raw_rows
),
stripped AS (
    SELECT row_seq,
           regexp_replace(
               COLUMNS('^(dba|boro|zipcode|cuisine_description|critical_flag|score|.*_date)$'),
               '^[\p{Z}\t-\r\x1c-\x1f\x{85}]+|[\p{Z}\t-\r\x1c-\x1f\x{85}]+$', '', 'g'
           )
    FROM present
),
dates AS (
    SELECT row_seq,
           CASE
               WHEN regexp_matches(COLUMNS('_date$'), '^0000|/0000$') THEN NULL
               WHEN regexp_full_match(
                   COLUMNS('_date$'), '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
               ) THEN try_cast(COLUMNS('_date$') AS TIMESTAMP)
               WHEN regexp_full_match(COLUMNS('_date$'), '\d\d?/\d\d?/\d{4}')
                   THEN try_strptime(COLUMNS('_date$'), '%m/%d/%Y')
           END
    FROM stripped
),
scores AS (
    WITH texts AS (SELECT DISTINCT score AS text FROM stripped)
    SELECT text, whole FROM ${numbers}
)
SELECT p.* REPLACE (
    CASE WHEN s.dba NOT IN ('', 'NAN', 'None', 'nan') THEN s.dba END AS dba,
    CASE WHEN upper(s.boro) NOT IN ('', '0', '0.0', 'NAN', 'NONE') THEN upper(s.boro) ELSE 'UNKNOWN' END AS boro,
    CASE WHEN s.zipcode NOT IN ('', 'NAN', 'None', 'nan', '0', '0.0', 'N/A', 'n/a') THEN s.zipcode END AS zipcode,
    CASE WHEN s.cuisine_description NOT IN ('', 'NAN', 'None', 'nan') THEN s.cuisine_description END
        AS cuisine_description,
    CASE WHEN s.critical_flag = '' THEN '' ELSE array_to_string(
        [upper(run[1]) || lower(run[2:])
         FOR run IN regexp_extract_all(s.critical_flag, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')], ''
    ) END AS critical_flag,
    scores.whole AS score,
    CASE WHEN d.inspection_date::DATE <> DATE '1900-01-01' THEN d.inspection_date END AS inspection_date,
    d.grade_date AS grade_date,
    d.record_date AS record_date
)
FROM present p
JOIN stripped s ON s.row_seq = p.row_seq
JOIN dates d ON d.row_seq = p.row_seq
LEFT JOIN scores ON scores.text = s.score
