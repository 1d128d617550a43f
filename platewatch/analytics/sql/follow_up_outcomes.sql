WITH visits AS MATERIALIZED (SELECT * FROM ${scored_visits}),
follow_ups AS (SELECT * FROM visits WHERE ends_with(inspection_type, 'Follow-up'))
SELECT v.camis, v.inspection_date, v.inspection_type, v.score, f.inspection_date AS follow_up_date,
       f.score AS follow_up_score, (f.inspection_date::DATE - v.inspection_date::DATE)::INT AS days_between,
       f.score - v.score AS score_change
FROM visits v
LEFT JOIN follow_ups f
    ON f.camis = v.camis
    AND f.inspection_date::DATE BETWEEN v.inspection_date::DATE + 1 AND v.inspection_date::DATE + 180
WHERE ends_with(v.inspection_type, 'First visit')
QUALIFY row_number() OVER (
    PARTITION BY v.camis, v.inspection_date, v.inspection_type ORDER BY f.inspection_date, f.inspection_type
) = 1
