WITH entries AS (
    SELECT camis, count(score) AS inspection_count, if(count(score) >= 3, avg(score::DOUBLE), NULL) AS avg_score
    FROM ${dim_restaurant} LEFT JOIN ${scored_visits} USING (camis)
    GROUP BY camis
)
SELECT row_number() OVER (ORDER BY avg_score DESC NULLS LAST, camis) AS position, *,
       if(avg_score IS NULL, NULL, rank() OVER (ORDER BY avg_score DESC NULLS LAST)) AS score_rank
FROM entries
