-- Every citation row after cleaning, copies included.
WITH raw_rows AS (SELECT COLUMNS(lambda name: name NOT LIKE 'computed_region_%') FROM citations)
SELECT * FROM ${cleaned_rows}
