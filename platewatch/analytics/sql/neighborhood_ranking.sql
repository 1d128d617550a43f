SELECT row_number() OVER (ORDER BY avg(score::DOUBLE) DESC, nta)::INT AS position, nta,
       count(DISTINCT camis) AS restaurants, count(*) AS total_inspections, avg(score::DOUBLE) AS avg_score,
       median(score::DOUBLE) AS median_score, 100 * sum(critical_violation_count) / count(*) AS critical_rate_pct
FROM ${scored_visits} JOIN ${dim_restaurant} USING (camis)
WHERE nta IS NOT NULL
GROUP BY nta
HAVING count(*) >= 50
