SELECT 'bronze' AS layer, 'raw' AS table_name, 'csv' AS format, count(*) AS row_count, 31 AS column_count
FROM citations
UNION ALL SELECT 'silver', 'silver', 'parquet', count(*), 27 FROM ${silver_build}
UNION ALL SELECT 'gold', 'fact_inspections', 'parquet', count(*), 10 FROM ${fact_inspections}
UNION ALL SELECT 'gold', 'dim_restaurant', 'parquet', count(*), 13 FROM ${dim_restaurant}
UNION ALL SELECT 'gold', 'dim_cuisine', 'parquet', count(*), 2 FROM ${dim_cuisine}
UNION ALL SELECT 'gold', 'dim_date', 'parquet', count(*), 6 FROM ${dim_date}
