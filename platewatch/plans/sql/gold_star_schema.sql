WITH gold_rows AS (
    SELECT 'fact_inspections' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM ${fact_inspections}
    UNION ALL SELECT 'dim_restaurant', [UNPACK(COLUMNS(*)::VARCHAR)] FROM ${dim_restaurant}
    UNION ALL SELECT 'dim_cuisine', [UNPACK(COLUMNS(*)::VARCHAR)] FROM ${dim_cuisine}
    UNION ALL SELECT 'dim_date', [UNPACK(COLUMNS(*)::VARCHAR)] FROM ${dim_date}
),
widths (table_name, column_count) AS (
    VALUES ('fact_inspections', 10), ('dim_restaurant', 13), ('dim_cuisine', 2), ('dim_date', 6)
)
SELECT table_name, count(cells) AS row_count, column_count,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM widths LEFT JOIN gold_rows USING (table_name)
GROUP BY table_name, column_count
