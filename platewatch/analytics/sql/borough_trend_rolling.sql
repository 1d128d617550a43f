WITH visits AS MATERIALIZED (
    SELECT boro, date_trunc('month', inspection_date)::DATE AS month, score::DOUBLE AS score
    FROM ${enriched_visits}
    WHERE score IS NOT NULL AND boro IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND')
),
calendar AS (
    SELECT boro, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS year_month
    FROM visits
    GROUP BY boro
)
SELECT c.boro, year_month, count(*) FILTER (month = year_month) AS inspection_count,
       avg(score) FILTER (month = year_month) AS avg_score, count(score) AS rolling_count, avg(score) AS rolling_avg
FROM calendar c
LEFT JOIN visits v ON v.boro = c.boro AND month BETWEEN year_month - INTERVAL 11 MONTH AND year_month
GROUP BY c.boro, year_month
