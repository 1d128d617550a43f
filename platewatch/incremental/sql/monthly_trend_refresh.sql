WITH earlier AS (
    SELECT date_trunc('month', inspection_date)::DATE AS year_month, count(*) AS visits, avg(score::DOUBLE) AS mean
    FROM ${scored_visits}
    GROUP BY year_month
),
later AS (
    SELECT date_trunc('month', inspection_date)::DATE AS year_month, count(score) AS inspection_count,
           avg(score::DOUBLE) AS avg_score, bool_or(change <> 'kept') AS refreshed
    FROM ${fact_upsert}
    GROUP BY year_month
)
SELECT year_month, inspection_count, avg_score, coalesce(visits, 0) AS previous_count, mean AS previous_avg_score,
       refreshed
FROM later LEFT JOIN earlier USING (year_month)
WHERE inspection_count >= 10
