WITH judged AS (
    SELECT camis, inspection_date, (max(inspection_date) OVER (PARTITION BY camis) - INTERVAL 3 YEAR)::DATE AS cutoff
    FROM ${fact_upsert}
)
SELECT camis, cutoff, count(*) FILTER (inspection_date >= cutoff) AS kept_visits,
       count(*) FILTER (inspection_date < cutoff) AS removed_visits,
       min(inspection_date) FILTER (inspection_date >= cutoff) AS oldest_kept
FROM judged
GROUP BY camis, cutoff
