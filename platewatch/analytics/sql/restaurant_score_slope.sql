SELECT camis, count(*) AS inspection_count, min(inspection_date)::DATE AS first_day,
       max(inspection_date)::DATE AS last_day,
       365 * regr_slope(score, inspection_date::DATE - DATE '2020-01-01') AS points_per_year
FROM ${scored_visits}
GROUP BY camis
HAVING count(*) >= 3 AND first_day < last_day
