WITH reasons AS (
    SELECT row_seq,
           CASE WHEN row_seq <> silver_row_seq THEN 'duplicate'
                WHEN d.was_placeholder THEN 'placeholder_date'
                WHEN b.inspection_date IS NULL THEN 'missing_date'
                WHEN d.inspection_date IS NULL THEN 'bad_date'
                WHEN b.camis IS NULL THEN 'no_camis'
                WHEN b.inspection_type IS NULL THEN 'no_type'
           END AS reason
    FROM ${silver_row_of}
    JOIN ${parse_dates} d USING (row_seq)
    JOIN ${bronze_csv_round_trip} b USING (row_seq)
)
SELECT row_seq, reason, camis, inspection_date, inspection_type
FROM reasons JOIN citations USING (row_seq)
WHERE reason IS NOT NULL
