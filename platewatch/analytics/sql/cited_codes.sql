-- Each code once for each visit that cites it.
SELECT DISTINCT camis, inspection_date, inspection_type, violation_code
FROM ${visit_rows}
WHERE violation_code IS NOT NULL
