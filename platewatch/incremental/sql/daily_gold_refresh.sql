-- The four reports before and after the updates, side by side.
WITH visits AS MATERIALIZED (
    SELECT 'before' AS state, camis, inspection_date, score, dba, boro, cuisine_description FROM ${enriched_visits}
    UNION ALL
    SELECT 'after', camis, inspection_date, score, dba, boro, cuisine_description
    FROM ${fact_upsert} f LEFT JOIN ${dim_restaurant_upsert} r USING (camis)
),
labelled AS (
    SELECT state, score, 'borough_summary' AS report, boro AS label, 1 AS minimum FROM visits
    WHERE boro IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND')
    UNION ALL
    SELECT state, score, 'cuisine_summary', cuisine_description, 50 FROM visits WHERE cuisine_description IS NOT NULL
    UNION ALL
    SELECT state, score, 'worst_restaurants', camis, 3 FROM visits
    WHERE dba IS NOT NULL AND cuisine_description IS NOT NULL
    UNION ALL
    SELECT state, score, 'monthly_trend', strftime(inspection_date, '%Y-%m'), 10 FROM visits
),
means AS (
    SELECT state, report, label, avg(score::DOUBLE) AS mean, count(score) AS inspections
    FROM labelled
    GROUP BY state, report, label, minimum
    HAVING count(score) >= minimum
),
lines AS MATERIALIZED (
    SELECT state, report, label, inspections,
           if(report = 'monthly_trend', mean, round_even(mean * 100, 0) / 100) AS avg_score,
           row_number() OVER (PARTITION BY state, report ORDER BY CASE report
               WHEN 'borough_summary'
                   THEN list_position(['MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND'], label)
               WHEN 'monthly_trend' THEN 0
               ELSE -mean
           END, label)::INT AS position
    FROM means
    QUALIFY report = 'monthly_trend' OR position <= 20
)
SELECT a.report, a.position, a.label, a.avg_score, a.inspections,
       b.position AS previous_position, b.avg_score AS previous_avg_score, b.inspections AS previous_inspections
FROM lines a LEFT JOIN lines b ON b.state = 'before' AND b.report = a.report AND b.label = a.label
WHERE a.state = 'after'
