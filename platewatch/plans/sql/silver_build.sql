SELECT min(row_seq) AS row_seq, * EXCLUDE (row_seq) FROM ${cleaned_citations} GROUP BY ALL
