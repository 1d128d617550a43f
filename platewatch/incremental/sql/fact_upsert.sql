WITH base AS MATERIALIZED (SELECT * FROM ${fact_inspections}),
latest AS MATERIALIZED (SELECT * EXCLUDE (versions) FROM ${stream_visit_rollup})
SELECT *, NULL::DATE AS batch_date, 'kept' AS change
FROM base ANTI JOIN latest USING (camis, inspection_date, inspection_type)
UNION ALL
SELECT *, 'replaced' FROM latest SEMI JOIN base USING (camis, inspection_date, inspection_type)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN base USING (camis, inspection_date, inspection_type)
