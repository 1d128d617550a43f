SELECT * FROM ${fact_inspections} WHERE score IS NOT NULL
