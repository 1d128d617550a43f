WITH gradings AS (
    SELECT camis, inspection_date, first(grade ORDER BY batch_date DESC, update_seq) AS grade
    FROM ${cleaned_updates}
    WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND grade IN ('A', 'B', 'C')
    GROUP BY camis, inspection_date
)
SELECT *, lag(inspection_date) OVER in_order AS previous_date, lag(grade) OVER in_order AS previous_grade,
       coalesce(grade > previous_grade, false) AS downgraded
FROM gradings
WINDOW in_order AS (PARTITION BY camis ORDER BY inspection_date)
QUALIFY lead(grade) OVER in_order IS NULL
