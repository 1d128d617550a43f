-- The Silver rows that belong to a visit.
SELECT * FROM ${silver_build}
WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND inspection_type IS NOT NULL
