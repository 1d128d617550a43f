SELECT row_seq,
       CASE WHEN COLUMNS(* EXCLUDE (row_seq)) NOT IN (
           '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
           '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
       ) THEN COLUMNS(* EXCLUDE (row_seq)) END
FROM citations
