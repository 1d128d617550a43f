WITH ranked_rows AS (
    SELECT *, row_number() OVER (ORDER BY record_date DESC NULLS LAST, origin, source_seq) AS place
    FROM ${silver_incremental_merge}
)
SELECT merged.*,
       CASE WHEN base.camis IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM base THEN 'changed'
            ELSE 'unchanged'
       END AS change
FROM ${latest_attributes} merged LEFT JOIN ${dim_restaurant} base ON base.camis = merged.camis
