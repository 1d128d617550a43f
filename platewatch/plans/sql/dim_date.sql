SELECT DISTINCT inspection_date, year(inspection_date)::INT AS year, month(inspection_date)::INT AS month,
       monthname(inspection_date) AS month_name, quarter(inspection_date)::INT AS quarter,
       dayname(inspection_date) AS day_of_week
FROM ${silver_build}
WHERE inspection_date IS NOT NULL
