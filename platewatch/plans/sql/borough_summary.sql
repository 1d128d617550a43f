WITH listed AS (
    SELECT *, list_position(['MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND'], boro) AS place
    FROM ${enriched_visits}
)
SELECT row_number() OVER (ORDER BY place)::INT AS position, boro,
       round_even(avg(score::DOUBLE) * 100, 0) / 100 AS avg_score,
       count(*) AS total_inspections,
       count(*) FILTER (grade = 'A') AS grade_a_count,
       count(*) FILTER (grade = 'B') AS grade_b_count,
       count(*) FILTER (grade = 'C') AS grade_c_count,
       round_even(grade_a_count / total_inspections * 100 * 10, 0) / 10 AS grade_a_pct
FROM listed
WHERE score IS NOT NULL AND place IS NOT NULL
GROUP BY boro, place
