WITH tokens AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ])
),
texts AS (SELECT DISTINCT boro AS text FROM citation_updates)
SELECT batch_date, count(*) AS row_count,
       count(*) FILTER (coalesce(score, '') IN (FROM tokens)) AS null_score_count,
       count(*) FILTER (coalesce(grade, '') IN (FROM tokens)) AS null_grade_count,
       count(*) FILTER (coalesce(violation_code, '') IN (FROM tokens)) AS null_violation_code_count,
       count(*) FILTER (regexp_matches(inspection_date, '^[\p{Z}\t-\r\x1c-\x1f\x{85}]*(1900-01-01|0?1/0?1/1900)'))
           AS placeholder_inspection_date_count,
       count(*) FILTER (whole = 0) AS invalid_boro_zero_count,
       count(*) FILTER (received_at::DATE > batch_date) AS late_row_count
FROM citation_updates LEFT JOIN ${numbers} ON text = boro
GROUP BY batch_date
