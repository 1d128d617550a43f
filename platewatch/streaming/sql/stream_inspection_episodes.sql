WITH visits AS (SELECT DISTINCT camis, inspection_date, inspection_type FROM ${cleaned_updates}),
gaps AS (
    SELECT *,
           inspection_date::DATE - lag(inspection_date::DATE) OVER (PARTITION BY camis ORDER BY inspection_date) AS gap
    FROM visits
    WHERE COLUMNS(*) IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY camis ORDER BY inspection_date) AS episode FROM gaps
)
SELECT camis, min(inspection_date) AS started, max(inspection_date) AS ended, count(*) AS visits
FROM numbered
GROUP BY camis, episode
