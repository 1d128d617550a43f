WITH counts AS (SELECT count(*) AS all_rows, count(COLUMNS(* EXCLUDE (row_seq))) FROM ${silver_build})
SELECT column_name, all_rows - filled AS null_count,
       round_even(100 * null_count / all_rows * 10, 0) / 10 AS null_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME column_name VALUE filled)
WHERE filled < all_rows
