WITH cited AS (
    SELECT DISTINCT camis, inspection_date, inspection_type, violation_code
    FROM ${cleaned_updates}
    WHERE critical_flag = 'Critical'
),
windows AS (
    SELECT camis, date_trunc('week', inspection_date)::TIMESTAMP - to_weeks(unnest([0, 1, 2, 3])) AS window_start
    FROM cited
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 28 DAY AS window_end, coalesce(r.boro, 'UNKNOWN') AS boro,
       count(*) AS critical_citations
FROM windows LEFT JOIN ${dim_restaurant} r USING (camis)
GROUP BY 1, 2, 3
