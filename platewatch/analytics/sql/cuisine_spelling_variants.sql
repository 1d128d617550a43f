-- DuckDB's levenshtein counts bytes, so one edit is spelled out in code points here.
WITH spellings AS MATERIALIZED (
    SELECT cuisine_description, lower(cuisine_description) AS folded, count(*) AS row_count
    FROM ${silver_build}
    WHERE cuisine_description IS NOT NULL
    GROUP BY cuisine_description
)
SELECT a.cuisine_description, a.row_count, b.cuisine_description AS canonical, (a.folded <> b.folded)::INT AS edits
FROM spellings a
JOIN spellings b ON list_bool_or([
    left(a.folded, kept) = left(b.folded, kept) AND (
        a.folded[kept + 2:] = b.folded[kept + 2:]
        OR a.folded[kept + 1:] = b.folded[kept + 2:]
        OR a.folded[kept + 2:] = b.folded[kept + 1:]
    )
    FOR kept IN generate_series(0, length(a.folded))
])
QUALIFY row_number() OVER (PARTITION BY a.cuisine_description ORDER BY b.row_count DESC, b.cuisine_description) = 1
