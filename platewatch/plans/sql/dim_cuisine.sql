SELECT row_number() OVER (ORDER BY cuisine_description) AS cuisine_id, cuisine_description
FROM (SELECT DISTINCT cuisine_description FROM ${silver_build} WHERE cuisine_description IS NOT NULL)
