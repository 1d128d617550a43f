WITH states AS (
    SELECT camis, record_date AS valid_from,
           last_value(dba IGNORE NULLS) OVER so_far AS dba,
           last_value(boro IGNORE NULLS) OVER so_far AS boro,
           last_value(cuisine_description IGNORE NULLS) OVER so_far AS cuisine_description
    FROM ${silver_build}
    WHERE camis IS NOT NULL AND record_date IS NOT NULL
    WINDOW so_far AS (PARTITION BY camis ORDER BY record_date, row_seq DESC)
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY camis, record_date)
),
changes AS (
    SELECT * FROM states
    QUALIFY [dba, boro, cuisine_description]
        IS DISTINCT FROM lag([dba, boro, cuisine_description]) OVER (PARTITION BY camis ORDER BY valid_from)
)
SELECT camis, row_number() OVER in_order::INT AS version, dba, boro, cuisine_description, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY camis ORDER BY valid_from)
