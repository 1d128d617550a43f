WITH months AS (
    SELECT date_trunc('month', inspection_date)::DATE AS year_month, avg(score::DOUBLE) AS avg_score,
           count(*) AS inspection_count
    FROM ${scored_visits}
    GROUP BY year_month
    HAVING count(*) >= 10
)
SELECT *, year_month::TIMESTAMP AS year_month_dt,
       CASE WHEN count(*) OVER last_twelve >= 6 THEN avg(avg_score) OVER last_twelve END AS rolling_avg
FROM months
WINDOW last_twelve AS (ORDER BY year_month ROWS 11 PRECEDING)
