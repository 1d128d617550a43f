WITH checked AS (
    SELECT row_seq, camis,
           score < 0 AS negative_score,
           grade_date::DATE < inspection_date::DATE AS graded_before_visit,
           record_date::DATE < inspection_date::DATE AS recorded_before_visit,
           grade IS NOT NULL AND score IS NULL AS grade_without_score,
           critical_flag = 'Critical' AND violation_code IS NULL AS critical_without_code,
           NOT regexp_full_match(zipcode, '\d{5}') AS bad_zipcode
    FROM ${silver_build}
)
SELECT row_seq, rule, camis
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (row_seq, camis)) INTO NAME rule VALUE broken)
WHERE broken
