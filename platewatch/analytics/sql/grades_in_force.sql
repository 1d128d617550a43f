WITH gradings AS MATERIALIZED (
    SELECT *, date_trunc('month', inspection_date)::DATE AS month
    FROM ${enriched_visits}
    WHERE grade IN ('A', 'B', 'C')
),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS year_month FROM gradings
),
held AS (
    SELECT year_month, boro, camis, first(grade ORDER BY inspection_date DESC, inspection_type DESC) AS grade
    FROM calendar JOIN gradings ON month <= year_month
    GROUP BY year_month, boro, camis
)
SELECT year_month, boro, grade, count(*) AS restaurants FROM held GROUP BY year_month, boro, grade
