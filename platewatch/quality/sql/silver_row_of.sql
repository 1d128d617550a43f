-- For each citation row, the Silver row that stands for it.
SELECT unnest(members) AS row_seq, list_min(members) AS silver_row_seq, camis, inspection_date, inspection_type
FROM (SELECT list(row_seq) AS members, * EXCLUDE (row_seq) FROM ${cleaned_citations} GROUP BY ALL)
