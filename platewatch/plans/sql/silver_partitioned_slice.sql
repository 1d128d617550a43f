SELECT boro, month(inspection_date)::INT AS month, cuisine_description, count(*) AS citation_rows,
       count(*) FILTER (critical_flag = 'Critical') AS critical_rows, count(DISTINCT camis) AS restaurants
FROM ${silver_build}
WHERE year(inspection_date) = 2024 AND boro IN ('MANHATTAN', 'QUEENS')
GROUP BY 1, 2, 3
