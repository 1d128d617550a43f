SELECT 'inspection_date' AS series, count(*) AS value_count, min(inspection_date) AS earliest,
       max(inspection_date) AS latest
FROM ${dim_date}
UNION ALL
SELECT 'trend_month', count(*), min(year_month_dt), max(year_month_dt) FROM ${monthly_trend}
