WITH critical AS (
    SELECT *, visit_no - row_number() OVER (PARTITION BY camis ORDER BY visit_no) AS streak
    FROM ${numbered_visits}
    WHERE critical_violation_count > 0
)
SELECT camis, min(visit_no) AS first_visit_no, min(inspection_date) AS started, max(inspection_date) AS ended,
       count(*) AS visits, sum(critical_violation_count)::BIGINT AS critical_violations,
       bool_or(visit_no = last_visit_no) AS ongoing
FROM critical
GROUP BY camis, streak
HAVING count(*) >= 3
