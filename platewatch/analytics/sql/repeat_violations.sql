WITH cited AS MATERIALIZED (
    SELECT * FROM ${numbered_visits} JOIN ${cited_codes} USING (camis, inspection_date, inspection_type)
)
SELECT c.violation_code, count(*) AS followed_visits, count(n.camis) AS repeated_visits,
       count(n.camis) / count(*) AS repeat_rate
FROM cited c
LEFT JOIN cited n ON n.camis = c.camis AND n.visit_no = c.visit_no + 1 AND n.violation_code = c.violation_code
WHERE c.visit_no < c.last_visit_no
GROUP BY c.violation_code
