SELECT camis, inspection_date, inspection_type,
       first(action ORDER BY row_seq) FILTER (action IS NOT NULL) AS action,
       first(score ORDER BY row_seq) FILTER (score IS NOT NULL) AS score,
       first(grade ORDER BY row_seq) FILTER (grade IS NOT NULL) AS grade,
       first(grade_date ORDER BY row_seq) FILTER (grade_date IS NOT NULL) AS grade_date,
       count(violation_code) AS violation_count,
       count(*) FILTER (critical_flag = 'Critical') AS critical_violation_count,
       count(violation_code) > 0 AS has_violation
FROM ${visit_rows}
GROUP BY camis, inspection_date, inspection_type
