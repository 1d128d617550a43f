WITH spellings AS (SELECT row_seq, [*COLUMNS(* EXCLUDE (row_seq))] AS spelling FROM citations)
SELECT silver_row_seq AS row_seq, max(s.row_seq) AS last_row_seq, camis, count(*) AS copies,
       count(DISTINCT spelling) AS raw_variants
FROM ${silver_row_of} s JOIN spellings USING (row_seq)
GROUP BY silver_row_seq, camis
HAVING count(*) > 1
