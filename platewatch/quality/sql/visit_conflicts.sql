WITH fields AS (
    SELECT row_seq, camis, inspection_date, inspection_type, action, score::VARCHAR AS score, grade,
           grade_date::VARCHAR AS grade_date
    FROM ${visit_rows}
),
cells AS (
    SELECT *, first(value) OVER (PARTITION BY camis, inspection_date, inspection_type, column_name ORDER BY row_seq)
               AS chosen
    FROM (UNPIVOT fields ON action, score, grade, grade_date INTO NAME column_name VALUE value)
)
SELECT camis, inspection_date, inspection_type, column_name, count(DISTINCT value) AS distinct_values,
       count(*) AS filled_rows, count(*) FILTER (value = chosen) AS agreeing_rows
FROM cells
GROUP BY camis, inspection_date, inspection_type, column_name
HAVING count(DISTINCT value) > 1
