SELECT f.camis, inspection_date, inspection_type, score, version, dba, boro, cuisine_description,
       valid_to IS NOT NULL AS superseded
FROM ${fact_inspections} f
LEFT JOIN ${restaurant_history} h
    ON h.camis = f.camis
    AND inspection_date >= if(version = 1, TIMESTAMP '-infinity', valid_from)
    AND inspection_date < coalesce(valid_to, TIMESTAMP 'infinity')
