SELECT column_name, value, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM ${silver_build}
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (boro, cuisine_description, action, violation_code, critical_flag, grade, inspection_type)
)
GROUP BY column_name, value
