SELECT 'borough_summary' AS report, position, boro AS label, avg_score, total_inspections AS inspections
FROM ${borough_summary}
UNION ALL
SELECT 'cuisine_summary', position, cuisine_description, avg_score, total_inspections FROM ${cuisine_summary}
UNION ALL
SELECT 'worst_restaurants', position, camis, avg_score, inspection_count FROM ${worst_restaurants}
UNION ALL
SELECT 'monthly_trend', row_number() OVER (ORDER BY year_month)::INT, strftime(year_month, '%Y-%m'), avg_score,
       inspection_count
FROM ${monthly_trend}
