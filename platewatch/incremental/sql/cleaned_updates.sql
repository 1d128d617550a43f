-- Every update row after cleaning, copies included.
WITH raw_rows AS (
    SELECT update_seq AS row_seq, * EXCLUDE (update_seq, batch_date, received_at) FROM citation_updates
)
SELECT u.update_seq, u.batch_date, u.received_at, c.* EXCLUDE (row_seq)
FROM ${cleaned_rows} c
JOIN citation_updates u ON u.update_seq = c.row_seq
