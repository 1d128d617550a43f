WITH scores AS (SELECT row_seq, score AS text FROM ${bronze_csv_round_trip}),
texts AS (SELECT DISTINCT text FROM scores)
SELECT row_seq, whole AS score,
       CASE WHEN text IS NULL THEN 'missing'
            WHEN digits IS NULL THEN 'not_number'
            WHEN whole IS NULL THEN 'not_whole'
            ELSE 'ok'
       END AS outcome
FROM scores LEFT JOIN ${numbers} USING (text)
