WITH sent AS (
    SELECT min(update_seq) AS update_seq, * EXCLUDE (update_seq, received_at)
    FROM ${cleaned_updates}
    WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND inspection_type IS NOT NULL
    GROUP BY ALL
)
SELECT camis, inspection_date, inspection_type,
       first(action ORDER BY update_seq) FILTER (action IS NOT NULL) AS action,
       first(score ORDER BY update_seq) FILTER (score IS NOT NULL) AS score,
       first(grade ORDER BY update_seq) FILTER (grade IS NOT NULL) AS grade,
       first(grade_date ORDER BY update_seq) FILTER (grade_date IS NOT NULL) AS grade_date,
       count(violation_code) AS violation_count,
       count(*) FILTER (critical_flag = 'Critical') AS critical_violation_count,
       count(violation_code) > 0 AS has_violation,
       batch_date, count(*) OVER visit AS versions
FROM sent
GROUP BY camis, inspection_date, inspection_type, batch_date
WINDOW visit AS (PARTITION BY camis, inspection_date, inspection_type)
QUALIFY batch_date = max(batch_date) OVER visit
