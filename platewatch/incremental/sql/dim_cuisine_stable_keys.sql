WITH base AS MATERIALIZED (SELECT * FROM ${dim_cuisine})
SELECT *, NULL::BIGINT AS first_update_seq FROM base
UNION ALL
SELECT (SELECT count(*) FROM base) + row_number() OVER (ORDER BY min(update_seq)), cuisine_description, min(update_seq)
FROM ${cleaned_updates} ANTI JOIN base USING (cuisine_description)
WHERE cuisine_description IS NOT NULL
GROUP BY cuisine_description
