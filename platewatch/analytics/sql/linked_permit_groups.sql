WITH RECURSIVE restaurants AS MATERIALIZED (
    SELECT camis, building, zipcode,
           if(regexp_full_match(phone, '\d{10}') AND phone <> '0000000000', phone, NULL) AS phone,
           upper(replace(trim(regexp_replace(street, '[\p{Z}\t-\r\x{85}]+', ' ', 'g')), 'ß', 'ss')) AS street
    FROM ${dim_restaurant}
),
links AS MATERIALIZED (
    SELECT a.camis, b.camis AS other FROM restaurants a JOIN restaurants b USING (phone)
    UNION
    SELECT a.camis, b.camis FROM restaurants a JOIN restaurants b USING (building, street, zipcode)
),
reach AS (
    SELECT camis, camis AS origin FROM restaurants
    UNION
    SELECT other, origin FROM reach JOIN links USING (camis) WHERE origin < other
),
members AS MATERIALIZED (SELECT camis, min(origin) AS group_id FROM reach GROUP BY camis),
records AS (
    SELECT group_id, count(DISTINCT camis) AS group_size, avg(score::DOUBLE) AS group_avg_score
    FROM members LEFT JOIN ${scored_visits} USING (camis)
    GROUP BY group_id
)
SELECT * FROM members JOIN records USING (group_id)
