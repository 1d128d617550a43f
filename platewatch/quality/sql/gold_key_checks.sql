WITH fact AS MATERIALIZED (SELECT * FROM ${fact_inspections}),
restaurants AS MATERIALIZED (SELECT * FROM ${dim_restaurant}),
cuisines AS MATERIALIZED (SELECT * FROM ${dim_cuisine}),
days AS MATERIALIZED (SELECT * FROM ${dim_date}),
updates AS MATERIALIZED (SELECT * FROM ${cleaned_updates})
SELECT 'fact_to_restaurant' AS check_name, count(camis) AS checked,
       (SELECT count(camis) FROM fact ANTI JOIN restaurants USING (camis)) AS unmatched
FROM fact
UNION ALL
SELECT 'restaurant_to_fact', count(camis), (SELECT count(camis) FROM restaurants ANTI JOIN fact USING (camis))
FROM restaurants
UNION ALL
SELECT 'update_to_restaurant', count(camis), (SELECT count(camis) FROM updates ANTI JOIN restaurants USING (camis))
FROM updates
UNION ALL
SELECT 'fact_to_date', count(*), (SELECT count(*) FROM fact ANTI JOIN days USING (inspection_date)) FROM fact
UNION ALL
SELECT 'date_to_fact', count(*), (SELECT count(*) FROM days ANTI JOIN fact USING (inspection_date)) FROM days
UNION ALL
SELECT 'restaurant_to_cuisine', count(cuisine_description),
       (SELECT count(cuisine_description) FROM restaurants ANTI JOIN cuisines USING (cuisine_description))
FROM restaurants
UNION ALL
SELECT 'cuisine_to_restaurant', count(cuisine_description),
       (SELECT count(cuisine_description) FROM cuisines ANTI JOIN restaurants USING (cuisine_description))
FROM cuisines
UNION ALL
SELECT 'update_to_cuisine', count(cuisine_description),
       (SELECT count(cuisine_description) FROM updates ANTI JOIN cuisines USING (cuisine_description))
FROM updates
