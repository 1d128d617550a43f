SELECT f.*, r.dba, r.boro, r.cuisine_description
FROM ${fact_inspections} f LEFT JOIN ${dim_restaurant} r USING (camis)
