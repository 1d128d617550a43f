SELECT grouping(boro, cuisine_id, year)::INT AS level, boro, cuisine_id, year, count(*) AS visits,
       count(score) AS scored_visits, count(DISTINCT camis) AS restaurants, avg(score::DOUBLE) AS avg_score,
       sum(critical_violation_count)::BIGINT AS critical_violations
FROM ${enriched_visits}
JOIN ${dim_date} USING (inspection_date)
LEFT JOIN ${dim_cuisine} USING (cuisine_description)
GROUP BY CUBE (boro, cuisine_id, year)
HAVING count(*) > 0
