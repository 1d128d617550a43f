WITH years AS MATERIALIZED (
    SELECT cuisine_description, year(inspection_date)::INT AS year, count(*) AS inspection_count,
           avg(score::DOUBLE) AS avg_score
    FROM ${enriched_visits}
    WHERE score IS NOT NULL AND cuisine_description IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) >= 10
)
SELECT y.*, rank() OVER (PARTITION BY y.year ORDER BY y.avg_score DESC)::INT AS year_rank,
       p.avg_score AS previous_avg_score,
       CASE sign(y.avg_score - p.avg_score) WHEN 1 THEN 'worse' WHEN -1 THEN 'better' WHEN 0 THEN 'same' END
           AS direction
FROM years y LEFT JOIN years p ON p.cuisine_description = y.cuisine_description AND p.year = y.year - 1
