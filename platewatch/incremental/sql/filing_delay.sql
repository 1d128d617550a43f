WITH arrivals AS (
    SELECT inspection_type, date_trunc('month', min(received_at))::DATE AS arrival_month,
           (min(received_at)::DATE - inspection_date::DATE)::INT AS delay
    FROM ${cleaned_updates} ANTI JOIN ${fact_inspections} USING (camis, inspection_date, inspection_type)
    WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND inspection_type IS NOT NULL
    GROUP BY camis, inspection_date, inspection_type
),
ranked AS (
    SELECT *, count(*) OVER (peers ORDER BY delay) AS at_most, count(*) OVER peers AS total
    FROM arrivals
    WINDOW peers AS (PARTITION BY inspection_type, arrival_month)
)
SELECT inspection_type, arrival_month, count(*) AS visits,
       min(delay) FILTER (2 * at_most >= total) AS median_days,
       min(delay) FILTER (10 * at_most >= 9 * total) AS p90_days,
       max(delay) AS max_days, avg(delay) AS avg_days
FROM ranked
GROUP BY inspection_type, arrival_month
