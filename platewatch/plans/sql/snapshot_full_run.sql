SELECT 'ingest' AS stage, 'bronze' AS output, count(*) AS row_count, NULL::BIGINT AS control_total FROM citations
UNION ALL SELECT 'profile', 'profile_metrics', 13, NULL
UNION ALL SELECT 'silver', 'silver', count(*), coalesce(sum(score), 0)::BIGINT FROM ${silver_build}
UNION ALL SELECT 'gold', 'fact_inspections', count(*), coalesce(sum(score), 0)::BIGINT FROM ${fact_inspections}
UNION ALL SELECT 'gold', 'dim_restaurant', count(*), NULL FROM ${dim_restaurant}
UNION ALL SELECT 'gold', 'dim_cuisine', count(*), NULL FROM ${dim_cuisine}
UNION ALL SELECT 'gold', 'dim_date', count(*), NULL FROM ${dim_date}
UNION ALL
SELECT 'expose', 'borough_summary', count(*), coalesce(sum(total_inspections), 0)::BIGINT FROM ${borough_summary}
UNION ALL
SELECT 'expose', 'cuisine_summary', count(*), coalesce(sum(total_inspections), 0)::BIGINT FROM ${cuisine_summary}
UNION ALL
SELECT 'expose', 'worst_restaurants', count(*), coalesce(sum(inspection_count), 0)::BIGINT FROM ${worst_restaurants}
UNION ALL
SELECT 'expose', 'monthly_trend', count(*), coalesce(sum(inspection_count), 0)::BIGINT FROM ${monthly_trend}
