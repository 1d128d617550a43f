-- The cuisine report over `labelled_visits`.
WITH cuisines AS (
    SELECT cuisine_description, avg(score::DOUBLE) AS mean, count(*) AS total_inspections,
           sum(critical_violation_count)::BIGINT AS critical_violation_count
    FROM labelled_visits
    WHERE score IS NOT NULL AND cuisine_description IS NOT NULL
    GROUP BY cuisine_description
    HAVING count(*) >= 50
)
SELECT row_number() OVER (ORDER BY mean DESC, cuisine_description)::INT AS position, cuisine_description,
       round_even(mean * 100, 0) / 100 AS avg_score, total_inspections, critical_violation_count,
       round_even(critical_violation_count / total_inspections * 100 * 10, 0) / 10 AS critical_rate_pct
FROM cuisines
QUALIFY position <= 20
