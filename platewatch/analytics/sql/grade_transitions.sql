WITH steps AS (
    SELECT boro, lag(grade) OVER in_order AS from_grade, grade AS to_grade,
           inspection_date::DATE - lag(inspection_date::DATE) OVER in_order AS days
    FROM ${enriched_visits}
    WHERE grade IN ('A', 'B', 'C')
    WINDOW in_order AS (PARTITION BY camis ORDER BY inspection_date, inspection_type)
)
SELECT boro, from_grade, to_grade, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY boro, from_grade) AS share, avg(days) AS avg_days
FROM steps
WHERE from_grade IS NOT NULL
GROUP BY boro, from_grade, to_grade
