SELECT date_trunc('month', inspection_date)::DATE AS year_month, count(*) AS inspection_count,
       count(*) FILTER (grade = 'A') AS grade_a_count,
       count(*) FILTER (grade = 'B') AS grade_b_count,
       count(*) FILTER (grade = 'C') AS grade_c_count,
       count(*) FILTER (grade NOT IN ('A', 'B', 'C')) AS other_grade_count,
       count(*) - count(grade) AS ungraded_count,
       100 * grade_a_count / count(*) AS grade_a_pct
FROM ${scored_visits}
GROUP BY year_month
HAVING count(*) >= 10
