-- For each restaurant of `ranked_rows`, each attribute's non-null value with the lowest `place`.
WITH attributes AS (
    SELECT camis, place, dba, boro, building, street, zipcode, phone, latitude, longitude,
           cuisine_description, nta, community_board, council_district
    FROM ranked_rows
    WHERE camis IS NOT NULL
)
SELECT camis, arg_min(COLUMNS(* EXCLUDE (camis, place)), place) FROM attributes GROUP BY camis
